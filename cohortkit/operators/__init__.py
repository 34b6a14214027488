"""DataFrame operators: cleaning, aggregation, statistics, reshaping, keyed loads and models."""
