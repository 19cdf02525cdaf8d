"""Small hand-worked inputs with known answers (made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillsight.functions.dates import elapsed_days
from tillsight.operators.cleaning import is_cancellation, model_lines, purchase_lines, sale_lines
from tillsight.operators.customers import customer_totals, lifetime_summary, rfm_metrics
from tillsight.plans.historical import historical_values
from tillsight.schemas import INVOICE_LINES

D = dt.datetime(2010, 12, 11)


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def hand_lines(spark):
    rows = [
        ("1001", "S1", "mug", 2, ts("2010-11-01 10:00:00"), 5.0, 1, "UK", ts("2010-11-01 10:05:00")),
        ("1001", "S2", "lamp", 1, ts("2010-11-01 10:00:00"), 20.0, 1, "UK", ts("2010-11-01 10:05:00")),
        ("1002", "S1", "mug", 4, ts("2010-12-01 09:00:00"), 5.0, 1, "UK", ts("2010-12-01 09:05:00")),
        ("C1003", "S1", "mug", -1, ts("2010-12-05 12:00:00"), 5.0, 1, "UK", ts("2010-12-05 12:05:00")),
        ("1004", "S3", "rug", 1, ts("2010-12-09 20:00:00"), 40.0, 2, "UK", ts("2010-12-09 20:05:00")),
        ("1005", "S4", "sample", 1, ts("2010-10-01 08:00:00"), 0.0, 3, "UK", ts("2010-10-01 08:05:00")),
        ("1006", "S1", None, 3, ts("2010-12-02 08:00:00"), 5.0, 2, "UK", ts("2010-12-02 08:05:00")),
        ("1007", "S1", "mug", 3, ts("2010-12-03 08:00:00"), 5.0, None, "UK", ts("2010-12-03 08:05:00")),
        ("1008", "S3", "rug", -1, ts("2010-11-20 08:00:00"), 10.0, 2, "UK", ts("2010-11-20 08:05:00")),
    ]
    return spark.createDataFrame(rows, INVOICE_LINES)


def test_rfm_metrics(hand_lines):
    got = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"])
           for r in rfm_metrics(sale_lines(hand_lines), D).collect()}
    assert got[1] == (9, 2, 50.0)
    assert got[2] == (1, 2, 30.0)
    assert got[3][2] == 0.0


def test_historical_value(hand_lines):
    got = {r["customer_id"]: r for r in historical_values(customer_totals(purchase_lines(hand_lines))).collect()}
    assert (got[1]["total_transaction"], got[1]["total_price"]) == (2, 50.0)
    assert got[1]["clv"] == pytest.approx(125.0)
    assert got[2]["clv"] == pytest.approx(80.0)
    assert got[3]["clv"] == pytest.approx(0.0)


def test_every_customer_repeating_gives_null_clv(spark):
    totals = spark.createDataFrame([(1, 2, 10.0), (2, 3, 20.0)],
                                   "customer_id long, total_transaction long, total_price double")
    assert all(r["clv"] is None for r in historical_values(totals).collect())


def test_lifetime_summary(hand_lines):
    got = {r["customer_id"]: r for r in lifetime_summary(model_lines(hand_lines), D).collect()}
    assert set(got) == {1}
    assert got[1]["span_weeks"] == pytest.approx(29 / 7)
    assert got[1]["age_weeks"] == pytest.approx(39 / 7)
    assert (got[1]["frequency"], got[1]["monetary"]) == (2, 25.0)


def test_elapsed_days_counts_whole_periods(spark):
    df = spark.createDataFrame([(ts("2020-01-01 23:00:00"), ts("2020-01-03 00:00:00"))],
                               "a timestamp_ntz, b timestamp_ntz")
    row = df.select(elapsed_days("a", "b").alias("f"), elapsed_days("b", "a").alias("r")).first()
    assert (row["f"], row["r"]) == (1, -2)


def test_cancellation_marker(spark):
    df = spark.createDataFrame([("C1",), ("1C",), ("c1",), (None,)], "invoice string")
    got = [r[0] for r in df.select(is_cancellation("invoice")).collect()]
    assert got == [True, True, False, False]
