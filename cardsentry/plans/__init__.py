"""Jobs: each wires sources, operators and sinks into one plan.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the source
tables as Parquet, and returns a DataFrame.
"""
