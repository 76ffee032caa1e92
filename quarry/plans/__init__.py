"""End-to-end jobs. Each module holds the DataFrame pipelines for one kind of input and,
for each report, a function ``(spark, data_dir)`` that reads the named Parquet tables in
``data_dir`` and returns the report as a DataFrame."""
