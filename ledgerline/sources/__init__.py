"""Sources and sinks: input tables, CSV text, the layered warehouse, JDBC keys, schema checks."""
