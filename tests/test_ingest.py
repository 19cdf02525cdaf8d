"""Spreadsheet-row and omnichannel ingest rules on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillsight.schemas import OMNI_CUSTOMERS, OMNI_UPDATES, SHEET_ROWS
from tillsight.sources import omnichannel as omni
from tillsight.sources import workbooks

HEADER = list(workbooks.HEADER)


def sheet(spark, rows, header=HEADER):
    data = [("book.xlsx", "Year 2022-2023", 1, header)]
    data += [("book.xlsx", "Year 2022-2023", i + 2, cells) for i, cells in enumerate(rows)]
    return spark.createDataFrame(data, SHEET_ROWS)


def test_workbook_rows_are_typed_rejected_or_skipped(spark):
    # made-up spreadsheet rows covering each rule
    rows = [
        ["15000001", "85123A", "WHITE MUG", "6", "45003.5", "2.55", "12480.0", "United Kingdom"],
        ["15000001", "POST", "", "1", "2023-03-01 12:30:00", "18", "", "France"],
        ["15000002", "85123A", "MUG", "n/a", "45003.5", "2.55", "12480.0", "Spain"],
        ["15000003", "85123A", "MUG", "3", "45003.5", "2,55", "12480.0", "Spain"],
        ["15000004", "85123A", "MUG"],
        ["", "", "", "", "", "", "", ""],
        ["", "", "", "120", "", "", "", ""],
        ["15000005", "85123A", "MUG", "1", "2023-02-30 10:00:00", "1.5", "12480.0", "Spain"],
        ["15000006", "85123A", "MUG", "-2", "45000", "1.5", "12.5", "Spain"],
    ]
    df = sheet(spark, rows)
    lines = {r["row_number"]: r for r in workbooks.ingest(df).collect()}
    assert sorted(lines) == [2, 3]
    assert lines[2]["invoice_date"] == dt.datetime(2023, 3, 18, 12, 0, 0)
    assert (lines[2]["customer_id"], lines[2]["quantity"], lines[2]["price"]) == (12480, 6, 2.55)
    assert lines[3]["description"] is None and lines[3]["customer_id"] is None
    assert lines[3]["invoice_date"] == dt.datetime(2023, 3, 1, 12, 30)
    rejected = {r["row_number"] for r in workbooks.quarantine(df).collect()}
    assert rejected == {4, 5, 6, 9, 10}
    rep = workbooks.report(df).first()
    assert (rep["rows"], rep["lines"], rep["rejected"], rep["skipped"], rep["header_ok"]) == (10, 2, 5, 2, True)


def test_wrong_header_fails(spark):
    df = sheet(spark, [], header=HEADER[:-1] + ["Land"])
    with pytest.raises(ValueError):
        workbooks.ingest(df)


def omni_row(mid, first="2020-01-01", last="2021-01-01", online=1.0, offline=1.0):
    """A made-up omnichannel customer row for these tests."""
    return (mid, "store", "store", first, last, None, last, online, offline, 10.0, 20.0, "[]")


def test_omnichannel_validation(spark):
    rows = [omni_row("a"), omni_row("a"), omni_row("b"), omni_row("b", online=2.0),
            omni_row("c", first="2021-02-01"), omni_row("d", online=-1.0), omni_row("e", last="2021-13-01")]
    raw = spark.createDataFrame(rows, OMNI_CUSTOMERS)
    assert [r["master_id"] for r in omni.ingest_customers(raw).collect()] == ["a"]
    q = omni.quarantine_customers(raw).toPandas()
    assert sorted(q.master_id.tolist()) == ["b", "b", "c", "d", "e"]


def _update(mid, at, change, **kw):
    base = omni_row(mid, **kw)
    if change == "delete":
        base = (mid,) + (None,) * 11
    return (base[0], dt.datetime.fromisoformat(at), change, *base[1:])


def test_merge_rules(spark):
    customers = omni.ingest_customers(spark.createDataFrame(
        [omni_row("a"), omni_row("b"), omni_row("c")], OMNI_CUSTOMERS))
    ups = spark.createDataFrame([
        _update("a", "2025-12-01 10:00:00", "upsert", online=5.0),
        _update("a", "2025-12-02 10:00:00", "upsert", online=7.0),
        _update("b", "2025-12-03 10:00:00", "upsert", online=9.0),
        _update("b", "2025-12-03 10:00:00", "delete"),
        _update("c", "2025-12-04 10:00:00", "upsert", online=-3.0),
        _update("n", "2025-12-05 10:00:00", "upsert"),
        _update("n", "2025-12-05 10:00:00", "upsert"),
    ], OMNI_UPDATES)
    got = {r["master_id"]: r for r in omni.merge_updates(customers, ups).collect()}
    assert sorted(got) == ["a", "c", "n"]
    assert got["a"]["order_num_total_ever_online"] == 7.0
    assert got["a"]["updated_at"] == dt.datetime(2025, 12, 2, 10)
    assert got["c"]["updated_at"] is None
    again = omni.merge_updates(omni.merge_updates(customers, ups).drop("updated_at"), ups)
    assert sorted(r["master_id"] for r in again.collect()) == sorted(got)
    conflict = spark.createDataFrame([
        _update("a", "2025-12-01 10:00:00", "upsert", online=5.0),
        _update("a", "2025-12-01 10:00:00", "upsert", online=6.0)], OMNI_UPDATES)
    with pytest.raises(ValueError):
        omni.merge_updates(customers, conflict).collect()


def test_as_of_before_every_extract_is_the_ingested_table(spark, sf0001):
    from tillsight.plans.omnichannel import merge_omnichannel_updates

    early = merge_omnichannel_updates(spark, sf0001, as_of=dt.datetime(2000, 1, 1))
    assert early.where(F.col("updated_at").isNotNull()).count() == 0
    assert early.count() == omni.ingest_customers(
        spark.read.parquet(f"{sf0001}/omni_customers.parquet")).count()
