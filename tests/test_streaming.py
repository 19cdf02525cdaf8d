"""Streaming jobs give the batch answer, and a rerun resumes without
counting anything twice."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillsight.plans import omnichannel, rfm
from tillsight.session import work_path
from tillsight.sources.tables import read_table
from tillsight.streaming import jobs
from tillsight.streaming.runner import run_incremental, stream_table


def _sorted(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def test_streaming_rfm_equals_batch(spark, sf0001):
    got = _sorted(jobs.streaming_rfm_metrics(spark, sf0001), ["customer_id"])
    want = _sorted(rfm.rfm_metrics_job(spark, sf0001), ["customer_id"])
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_streaming_omnichannel_equals_batch(spark, sf0001):
    got = _sorted(jobs.streaming_omnichannel_merge(spark, sf0001), ["master_id"])
    batch = omnichannel.merge_omnichannel_updates(spark, sf0001).select(*jobs.MERGE_COLUMNS)
    pd.testing.assert_frame_equal(got, _sorted(batch, ["master_id"]), check_dtype=False)


def test_rerun_with_same_checkpoint_counts_once(spark, sf0001):
    table = work_path(spark, "test-resume")
    first = _sorted(jobs.ingest_invoice_lines(spark, sf0001, table), jobs.LINE_KEY)
    second = _sorted(jobs.ingest_invoice_lines(spark, sf0001, table), jobs.LINE_KEY)
    pd.testing.assert_frame_equal(first, second)
    assert first["copies"].sum() == spark.read.parquet(f"{sf0001}/invoice_lines.parquet").count()


def test_lines_move_once_to_be_folded(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/invoice_lines.parquet")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan(jobs.delivered_lines(lines))
    got = jobs.ingest_invoice_lines(spark, sf0001)
    assert plan(got).count("Exchange") == 1
    want = lines.groupBy(*jobs.LINE_KEY).agg(F.min("ingested_at").alias("first_ingested_at"), F.count(F.lit(1)).alias("copies"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_daily_revenue_matches_lines(spark, sf0001):
    daily = jobs.streaming_daily_revenue(spark, sf0001).toPandas()
    lines = pd.read_parquet(f"{sf0001}/invoice_lines.parquet")
    assert daily["lines"].sum() == len(lines)
    assert abs(daily["revenue"].sum() - (lines.quantity * lines.price).sum()) < 1e-6


def test_files_that_arrive_later_are_added(spark, sf0001):
    base = work_path(spark, "test-arrivals")
    lines = spark.read.parquet(f"{sf0001}/invoice_lines.parquet")
    # A folder of part files first, one more of these later.
    lines.where("quantity > 2").repartition(3).write.parquet(f"{base}/in/invoice_lines.parquet")
    first = jobs.streaming_daily_revenue(spark, f"{base}/in", f"{base}/table")
    assert first.agg({"lines": "sum"}).first()[0] == lines.where("quantity > 2").count()
    lines.where("quantity <= 2").write.parquet(f"{base}/in/invoice_lines_2.parquet")
    both = jobs.streaming_daily_revenue(spark, f"{base}/in", f"{base}/table")
    assert both.agg({"lines": "sum"}).first()[0] == lines.count()


def test_a_batch_that_runs_again_replaces_its_rows(spark, sf0001):
    base = work_path(spark, "test-replay")
    lines = spark.read.parquet(f"{sf0001}/invoice_lines.parquet")
    lines.repartition(4).write.parquet(f"{base}/in/invoice_lines.parquet")
    per_country = lambda batch: batch.groupBy("country").agg(F.count(F.lit(1)).alias("lines"))
    run = lambda: run_incremental(stream_table(spark, f"{base}/in", "invoice_lines", 1), f"{base}/table", per_country)
    first = run().collect()
    # As if the job had stopped between writing the last batch and noting it.
    commits = f"{base}/table/_checkpoint/commits".removeprefix("file:")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    again = run()
    assert last == 3 and os.path.exists(f"{commits}/{last}")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first))
    total = again.groupBy("country").agg(F.sum("lines"))
    assert sorted(map(tuple, total.collect())) == sorted(map(tuple, lines.groupBy("country").count().collect()))


def test_a_tie_settled_by_a_later_extract_stops_nothing(spark, sf0001):
    base = work_path(spark, "test-ties")
    read_table(spark, sf0001, "omni_customers").write.parquet(f"{base}/omni_customers.parquet")
    change = spark.read.parquet(f"{sf0001}/omni_updates.parquet").where("change = 'upsert'").limit(1).cache()
    at = lambda day, orders: change.withColumns({
        "extracted_at": F.lit(f"2031-01-0{day} 00:00:00").cast("timestamp_ntz"),
        "first_order_date": F.lit("2020-01-01"), "last_order_date": F.lit("2020-06-01"),
        "order_num_total_ever_online": F.lit(orders)})
    at(1, 4.0).unionByName(at(1, 5.0)).write.parquet(f"{base}/omni_updates.parquet")
    with pytest.raises(ValueError, match="share the latest extract time"):
        jobs.streaming_omnichannel_merge(spark, base, f"{base}/table")
    at(2, 6.0).write.parquet(f"{base}/omni_updates_2.parquet")
    got = jobs.streaming_omnichannel_merge(spark, base, f"{base}/table")
    row = got.where(F.col("master_id") == change.first()["master_id"]).first()
    assert row["order_num_total_ever_online"] == 6.0
