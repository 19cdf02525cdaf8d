"""End-to-end jobs.  Each public job takes ``(spark, source_dir, ...)`` where
``source_dir`` holds the input tables as ``<name>.parquet``, and returns a
DataFrame; optional output folders make the job also write its tables."""
