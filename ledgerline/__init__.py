"""ledgerline: a Spark-native bronze/silver/gold engine for dirty transaction feeds.

Raw CSV batches land as text in a bronze table, are validated and cleaned
against a declarative column spec, split into a typed silver table and a raw
quarantine (error) table, and feed a product dimension, a transaction fact
table and customer reports. Every step is a lazy DataFrame plan; the only
Python on the hot path is the code that builds Column expressions.
"""

__version__ = "0.1.0"
