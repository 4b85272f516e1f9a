"""End-to-end jobs. Each ``run_*`` function takes ``(spark, tables_dir)`` plus keyword
parameters, reads the raw tables from ``tables_dir`` and returns its result DataFrame."""
