"""End-to-end jobs. Each job is ``(spark, data_dir) -> DataFrame`` over the
tables in ``data_dir``; the DataFrame-level building blocks beside them take
DataFrames, so the same logic runs on tables, landed feeds and streams."""
