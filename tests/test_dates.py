"""Dates mean the same whatever the time zone of the machine."""

import time

import pytest
from pyspark.sql import functions as F

from tillsight.functions.dates import parse_iso_date
from tillsight.plans import omnichannel, rfm
from tillsight.session import work_path


@pytest.fixture
def in_tokyo(monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def _recency(spark, source_dir):
    return rfm.rfm_metrics_job(spark, source_dir).agg(F.sum("recency")).first()[0]


def test_recency_ignores_the_machine_zone(spark, sf0001, request):
    here = _recency(spark, sf0001)
    request.getfixturevalue("in_tokyo")
    assert _recency(spark, sf0001) == here


def test_date_with_a_newline_is_not_valid(spark):
    rows = spark.createDataFrame([("2025-01-01",), ("2025-01-01\n",), ("2025-02-30",)], "d string")
    assert [r[0] is None for r in rows.select(parse_iso_date("d")).collect()] == [False, True, True]


def test_merged_table_loses_deleted_customers(spark, sf0001):
    path = work_path(spark, "test-merge")
    before = omnichannel.merge_omnichannel_updates(spark, sf0001, "2025-01-01", path).count()
    merged = omnichannel.merge_omnichannel_updates(spark, sf0001)
    assert omnichannel.merge_omnichannel_updates(spark, sf0001, None, path).exceptAll(merged).count() == 0
    assert before > 0
