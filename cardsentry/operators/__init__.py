"""DataFrame -> DataFrame operators: joins, windows, aggregates, encoders, metrics."""
