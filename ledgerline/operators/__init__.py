"""DataFrame operators: routing, incremental key filters, aggregates, ranking, sketches, profiles."""
