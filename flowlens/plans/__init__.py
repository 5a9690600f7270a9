"""Ready-made jobs. Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
Parquet tables under ``data_dir`` and composes operators; nothing is collected to the driver."""
