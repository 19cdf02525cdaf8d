"""RFM segmentation jobs over invoice lines.

Cleaning: drop lines with a null description or customer, and cancellation
invoices (a capital 'C' anywhere).  Per customer: recency in whole days from
the last purchase to the analysis date D (00:00 two days after the latest
purchase), distinct invoices and net spend.  Customers with positive spend are
scored in quintiles and named by the segment rules.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillsight.functions.dates import naive_literal
from tillsight.operators.cleaning import purchase_lines, sale_lines
from tillsight.operators.customers import customer_country, rfm_metrics
from tillsight.operators.quantiles import bin_by_edges
from tillsight.operators.scoring import score_rfm
from tillsight.sources.sinks import export_csv, write_table
from tillsight.sources.tables import read_invoice_lines


def scored_customers(lines: DataFrame, analysis_date=None, key: str = "customer_id") -> DataFrame:
    """RFM table of customers with positive spend, from raw invoice lines."""
    metrics = (rfm_metrics(sale_lines(lines), analysis_date, key)
               .where(F.col("monetary") > 0)
               .persist(StorageLevel.MEMORY_AND_DISK))
    return score_rfm(metrics, key)


def segment_audience(segmented: DataFrame, segment: str, key: str = "customer_id") -> DataFrame:
    """Ids of the customers in one named segment (exact text match)."""
    return segmented.where(F.col("segment") == F.lit(segment)).select(key)


def rfm_segmentation(spark: SparkSession, source_dir: str, analysis_date=None,
                     table_path: str | None = None, audience_path: str | None = None,
                     audience_segment: str = "new_customers") -> DataFrame:
    """Score every customer by recency, frequency and spend and name their
    segment.  Optionally writes the segment table (keyed by customer_id) and
    the ids of one segment as CSV with a header."""
    result = scored_customers(read_invoice_lines(spark, source_dir), analysis_date)
    if table_path:
        write_table(result.repartition("customer_id"), table_path)
        result = spark.read.parquet(table_path)
    if audience_path:
        export_csv(segment_audience(result, audience_segment), audience_path)
    return result


def rfm_metrics_job(spark: SparkSession, source_dir: str, analysis_date=None) -> DataFrame:
    """Per-customer recency, frequency and monetary before any scoring."""
    return rfm_metrics(sale_lines(read_invoice_lines(spark, source_dir)), analysis_date)


def customers_by_code(spark: SparkSession, source_dir: str, code: str = "55") -> DataFrame:
    """Customers whose two-digit RFM code equals ``code``."""
    return rfm_segmentation(spark, source_dir).where(F.col("rfm_code") == F.lit(str(code)))


def export_segment_audience(spark: SparkSession, source_dir: str, segment: str = "new_customers",
                            csv_path: str | None = None) -> DataFrame:
    """Ids of one segment; with ``csv_path`` also written as CSV with header
    (an empty audience still gets its header)."""
    ids = segment_audience(rfm_segmentation(spark, source_dir), segment).select(
        F.col("customer_id").cast("long"))
    if csv_path:
        export_csv(ids, csv_path)
    return ids


def rfm_segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer count and mean recency, frequency and spend per segment."""
    return (rfm_segmentation(spark, source_dir).groupBy("segment")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.avg("recency").alias("recency_mean"), F.avg("frequency").alias("frequency_mean"),
                 F.avg("monetary").alias("monetary_mean")))


def segment_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net spend per segment and its share of all spend."""
    per_segment = (rfm_segmentation(spark, source_dir).groupBy("segment")
                   .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                        F.sum("monetary").alias("monetary_sum")))
    # At most one row per segment, so a window over all of them is cheap.
    total = F.sum("monetary_sum").over(Window.partitionBy())
    return per_segment.select("segment", "customers", "monetary_sum",
                              (F.col("monetary_sum") / total).alias("share"))


def rfm_score_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and spend in each (recency score, frequency score) cell,
    with the segment the cell maps to: the five-by-five map behind the
    segment names, showing how the customer base spreads over it."""
    return (rfm_segmentation(spark, source_dir)
            .groupBy("recency_score", "frequency_score", "segment")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.sum("monetary").alias("monetary_sum"), F.avg("monetary").alias("monetary_mean"),
                 F.avg("recency").alias("recency_mean"), F.avg("frequency").alias("frequency_mean")))


def frequency_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unique rank by (frequency, customer_id) and the frequency score."""
    from tillsight.operators.scoring import frequency_rank

    metrics = (rfm_metrics(sale_lines(read_invoice_lines(spark, source_dir)))
               .where(F.col("monetary") > 0).persist(StorageLevel.MEMORY_AND_DISK))
    ranked, _ = frequency_rank(metrics)
    return ranked.select("customer_id", "frequency", "frequency_rank", "frequency_score")


def lines_with_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line with a customer id, with that customer's segment attached.

    The segment table has one row per customer.  Each task holds its part of that
    table and lets the lines pass by unsorted, so memory follows the number of
    customers, not the lines of a very large account.
    """
    lines = read_invoice_lines(spark, source_dir)
    segments = scored_customers(lines).select("customer_id", "segment")
    return (lines.where(F.col("customer_id").isNotNull())
            .join(segments.hint("shuffle_hash"), "customer_id", "left")
            .select("invoice", "stock_code", "quantity", "invoice_date", "price", "customer_id",
                    "country", "segment"))


def approx_rfm_scores(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """RFM scores from approximate quintile edges, without ranking customers.

    Recency and monetary edges come from one ``percentile_approx`` pass.  The
    frequency ordering is (frequency, customer_id): an exact histogram of
    frequencies (one row per distinct count) locates each edge's frequency
    group, and an approximate id quantile inside that group completes it.
    """
    from tillsight.functions.segments import rfm_code as code_of, segment_label

    metrics = (rfm_metrics(sale_lines(read_invoice_lines(spark, source_dir)))
               .where(F.col("monetary") > 0).persist(StorageLevel.MEMORY_AND_DISK))
    probs = [0.2, 0.4, 0.6, 0.8]
    row = metrics.agg(F.count(F.lit(1)).alias("n"),
                      F.percentile_approx("recency", probs, accuracy).alias("r"),
                      F.percentile_approx("monetary", probs, accuracy).alias("m")).first()
    n = int(row["n"])
    hist = sorted((int(r[0]), int(r[1])) for r in metrics.groupBy("frequency").count().collect())
    edges_f = []
    for q in probs:
        target = q * (n - 1)
        before = 0
        for f, cnt in hist:
            if before + cnt > target:
                inner = (target - before) / max(cnt - 1, 1)
                edges_f.append((f, min(max(inner, 0.0), 1.0)))
                break
            before += cnt
    id_edges = {}
    for f, frac in edges_f:
        got = (metrics.where(F.col("frequency") == f)
               .agg(F.percentile_approx("customer_id", [frac], accuracy)).first()[0])
        id_edges[(f, frac)] = got[0]
    fscore = F.lit(1)
    for f, frac in edges_f:
        cid = id_edges[(f, frac)]
        above = (F.col("frequency") > f) | ((F.col("frequency") == f) & (F.col("customer_id") > cid))
        fscore = fscore + F.when(above, 1).otherwise(0)
    r_score = F.lit(6) - bin_by_edges("recency", [float(v) for v in row["r"]])
    m_score = bin_by_edges("monetary", [float(v) for v in row["m"]])
    return (metrics.withColumn("recency_score", r_score.cast("int"))
            .withColumn("frequency_score", fscore.cast("int"))
            .withColumn("monetary_score", m_score.cast("int"))
            .withColumn("rfm_code", code_of("recency_score", "frequency_score"))
            .withColumn("segment", segment_label("rfm_code"))
            .select("customer_id", "recency", "frequency", "monetary", "recency_score",
                    "frequency_score", "monetary_score", "rfm_code", "segment"))


def country_rfm_segmentation(spark: SparkSession, source_dir: str, analysis_date=None) -> DataFrame:
    """RFM scores and segments computed within each customer's country."""
    from tillsight.operators.scoring import score_rfm_grouped

    clean = sale_lines(read_invoice_lines(spark, source_dir))
    metrics = rfm_metrics(clean, analysis_date).where(F.col("monetary") > 0)
    customers = (metrics.join(customer_country(clean), "customer_id")
                 .persist(StorageLevel.MEMORY_AND_DISK))
    return score_rfm_grouped(customers, "country")


def _latest_date(clean: DataFrame):
    import datetime as dt

    row = clean.agg(F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi")).first()
    if row["hi"] is None:
        raise ValueError("no invoice line remains after cleaning")
    D = dt.datetime.combine(row["hi"].date(), dt.time()) + dt.timedelta(days=2)
    return row["lo"], D


def segment_migration(spark: SparkSession, source_dir: str, gap_days: int = 91) -> DataFrame:
    """Customers per (segment before, segment after) between D - gap and D."""
    import datetime as dt

    lines = read_invoice_lines(spark, source_dir)
    _, D = _latest_date(sale_lines(lines))
    D0 = D - dt.timedelta(days=gap_days)
    before = scored_customers(lines.where(F.col("invoice_date") < naive_literal(D0)), D0).select(
        "customer_id", F.col("segment").alias("segment_before"))
    after = scored_customers(lines).select("customer_id", F.col("segment").alias("segment_after"))
    return (before.join(after, "customer_id", "full")
            .groupBy("segment_before", "segment_after")
            .agg(F.count(F.lit(1)).cast("long").alias("customers")))


def totals_by_month(lines: DataFrame, last) -> DataFrame:
    """Spend, invoices and last purchase of every customer before the start of each
    month up to the date ``last``.

    Activity is rolled up per (customer, month) -- spend, last purchase and
    invoices first seen that month -- and each month's rollup is repeated once
    per later month start, so one pass over the lines serves all months."""
    month = F.trunc(F.to_date("invoice_date"), "month")
    spend = (lines.groupBy("customer_id", month.alias("month"))
             .agg(F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
                  F.max("invoice_date").alias("last_date"), F.lit(0).alias("new_invoices")))
    first_seen = (lines.groupBy("customer_id", "invoice").agg(F.min("invoice_date").alias("_first"))
                  .groupBy("customer_id", F.trunc(F.to_date("_first"), "month").alias("month"))
                  .agg(F.count(F.lit(1)).alias("new_invoices"))
                  .select("customer_id", "month", F.lit(None).cast("double").alias("revenue"),
                          F.lit(None).cast("timestamp_ntz").alias("last_date"), "new_invoices"))
    later = F.sequence(F.add_months("month", 1), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    return (spend.unionByName(first_seen).where(F.col("month") < F.lit(last))
            .select("*", F.explode(later).alias("_snapshot"))
            .withColumn("snapshot_date", F.col("_snapshot").cast("timestamp_ntz"))
            .groupBy("snapshot_date", "customer_id")
            .agg(F.sum("revenue").alias("monetary"), F.sum("new_invoices").cast("long").alias("frequency"),
                 F.max("last_date").alias("last_date")))


def monthly_rfm_snapshots(spark: SparkSession, source_dir: str,
                          table_path: str | None = None) -> DataFrame:
    """RFM segment of every customer at the start of each month after the first
    purchase, up to the analysis date.

    Snapshots are scored in one grouped job; a snapshot whose bin edges
    coincide is left out.
    """
    from tillsight.operators.scoring import score_rfm_grouped

    clean = sale_lines(read_invoice_lines(spark, source_dir))
    _, D = _latest_date(clean)
    metrics = (totals_by_month(clean, D.date().replace(day=1))
               .where(F.col("monetary") > 0)
               .select("snapshot_date", "customer_id",
                       F.floor(F.timestamp_diff("MICROSECOND", F.col("last_date"), F.col("snapshot_date"))
                               / F.lit(86_400_000_000)).cast("long").alias("recency"),
                       "frequency", "monetary")
               .persist(StorageLevel.MEMORY_AND_DISK))
    result = score_rfm_grouped(metrics, "snapshot_date", drop_failed=True).select(
        "snapshot_date", "customer_id", "recency", "frequency", "monetary", "rfm_code", "segment")
    if table_path:
        write_table(result, table_path, partition_by=["snapshot_date"])
        result = spark.read.parquet(table_path)
    return result


def segment_transitions(snapshots: DataFrame) -> DataFrame:
    """Moves between the RFM segments of consecutive monthly snapshots.

    ``snapshots`` has one row per (snapshot_date, customer_id) with a
    ``segment``.  Each customer's next snapshot comes from a window by
    customer ordered by date (at most one row per month of history per
    customer, so no window partition grows with the data); a pair counts only
    when the next snapshot is exactly one month later.  Shares are of the
    customers in the starting segment at the starting snapshot who also
    appear in the next one.
    """
    w = Window.partitionBy("customer_id").orderBy("snapshot_date")
    pairs = (snapshots.select("customer_id", "snapshot_date", F.col("segment").alias("segment_from"),
                              F.lead("snapshot_date").over(w).alias("next_snapshot_date"),
                              F.lead("segment").over(w).alias("segment_to"))
             .where(F.col("next_snapshot_date")
                    == F.add_months(F.col("snapshot_date"), 1).cast("timestamp_ntz")))
    counts = (pairs.groupBy("snapshot_date", "next_snapshot_date", "segment_from", "segment_to")
              .agg(F.count(F.lit(1)).cast("long").alias("customers")))
    # One row per (month, segment pair): small enough for a window per
    # starting segment.
    start = Window.partitionBy("snapshot_date", "segment_from")
    return counts.withColumn("share", F.col("customers") / F.sum("customers").over(start))


def segment_transition_matrix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment moves between every pair of consecutive monthly snapshots."""
    return segment_transitions(monthly_rfm_snapshots(spark, source_dir))


def segment_value_by_month(spark: SparkSession, source_dir: str, margin: float = 0.10) -> DataFrame:
    """Customers, historical value and spend per segment at every monthly snapshot.

    The value formula takes its customer count and churn from all buyers up to the
    snapshot, with or without a segment."""
    lines = read_invoice_lines(spark, source_dir)
    segments = monthly_rfm_snapshots(spark, source_dir).select("snapshot_date", "customer_id", "segment", "monetary")
    _, D = _latest_date(sale_lines(lines))
    totals = totals_by_month(purchase_lines(lines), D.date().replace(day=1)).select(
        "snapshot_date", "customer_id", F.col("monetary").alias("price"), F.col("frequency").alias("invoices"))
    # One row per month: adaptive execution broadcasts it.
    rates = totals.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("buyers"), (1 - F.avg((F.col("invoices") > 1).cast("int"))).alias("churn"))
    value = F.col("price") / F.col("invoices") * (F.col("invoices") / F.col("buyers"))
    clv = F.try_divide(value, F.col("churn")) * (F.col("price") * margin)
    valued = totals.join(rates, "snapshot_date").select("snapshot_date", "customer_id", clv.alias("clv"))
    return (segments.join(valued, ["snapshot_date", "customer_id"], "left").groupBy("snapshot_date", "segment")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("clv").alias("clv_sum"), F.avg("clv").alias("clv_mean"),
                 F.sum("monetary").alias("monetary_sum")))
