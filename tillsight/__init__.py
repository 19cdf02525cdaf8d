"""Customer segmentation and lifetime-value analytics on Spark.

The package turns invoice lines (or per-customer omnichannel summaries) into
recency/frequency/monetary segments, historical and model-based lifetime value,
value tiers and campaign audiences.  Every step is a DataFrame transformation:
scans, filters, hash aggregations, joins and windows that Spark plans and
distributes; only small, bounded results (model parameters, quantile edges,
bucket counts) ever reach the driver.

Layout:

* ``sources``   -- declared-schema readers, spreadsheet and extract ingest, sinks
* ``functions`` -- Column builders: dates, segment rules, model formulas
* ``operators`` -- DataFrame -> DataFrame building blocks (cleaning, quantiles,
                   outliers, profiling, customer aggregates, model fitting)
* ``plans``     -- end-to-end jobs taking ``(spark, source_dir)``
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
