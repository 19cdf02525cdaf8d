"""Text extracts: the same jobs over CSV copies of the tables give the same
results, and rows with a value that does not parse are set aside."""

import pytest

from tillsight.plans import omnichannel, rfm
from tillsight.schemas import SCHEMAS
from tillsight.sources.tables import read_table, unreadable_rows


@pytest.fixture(scope="module")
def csv_dir(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("csv_tables"))
    for name in ("invoice_lines", "omni_customers"):
        (read_table(spark, sf0001, name).write.option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(f"{folder}/{name}.csv"))
    return folder


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_tables_read_like_parquet(spark, sf0001, csv_dir):
    for name in ("invoice_lines", "omni_customers"):
        _same(read_table(spark, csv_dir, name), read_table(spark, sf0001, name))


def test_jobs_run_on_csv_extracts(spark, sf0001, csv_dir):
    _same(rfm.rfm_metrics_job(spark, csv_dir), rfm.rfm_metrics_job(spark, sf0001))
    _same(omnichannel.ingest_omnichannel(spark, csv_dir),
          omnichannel.ingest_omnichannel(spark, sf0001))


HEADER = ("master_id,order_channel,last_order_channel,first_order_date,last_order_date,"
          "last_order_date_online,last_order_date_offline,order_num_total_ever_online,"
          "order_num_total_ever_offline,customer_value_total_ever_offline,"
          "customer_value_total_ever_online,interested_in_categories_12")


def test_unreadable_csv_value_is_quarantined(spark, tmp_path):
    folder = tmp_path / "omni_customers.csv"
    folder.mkdir()
    # Made-up customers for this test: one valid row, one with a bad order count.
    rows = ["a" * 36 + ",store,store,2020-01-01,2020-06-01,,2020-06-01,0.0,3.0,120.5,0.0,[KADIN]",
            "b" * 36 + ",store,store,2020-01-01,2020-06-01,,2020-06-01,0.0,n/a,80.0,0.0,[KADIN]"]
    (folder / "part-0.csv").write_text("\n".join([HEADER, *rows]) + "\n")
    got = omnichannel.ingest_omnichannel(spark, str(tmp_path)).collect()
    assert [(r["master_id"][0], r["order_num_total_ever_offline"]) for r in got] == [("a", 3.0)]
    bad = omnichannel.quarantine_omnichannel_rows(spark, str(tmp_path)).collect()
    assert [(r["master_id"][0], r["reason"]) for r in bad] == [
        ("b", "order_num_total_ever_offline is not readable as double")]


def test_columns_are_found_by_name(spark, tmp_path):
    # Made-up lines: the columns in another order, one customer id damaged.
    (tmp_path / "invoice_lines.csv").write_text(
        "customer_id,invoice,country,price,quantity,description,stock_code,invoice_date,ingested_at\n"
        "12,i1,France,2.5,3,MUG ,m,2011-01-02 10:20:00,2011-01-03 00:00:00\n"
        ",i2,France,2.5,3,MUG,m,2011-01-02 10:20:00,2011-01-03 00:00:00\n"
        "1x,i3,France,2.5,3,MUG,m,2011-01-02 10:20:00,2011-01-03 00:00:00\n")
    got = read_table(spark, str(tmp_path), "invoice_lines")
    assert got.schema.names == SCHEMAS["invoice_lines"].names
    assert sorted((r.invoice, r.customer_id, r.price, r.description) for r in got.collect()) == [
        ("i1", 12, 2.5, "MUG "), ("i2", None, 2.5, "MUG")]
    assert [r.invoice for r in unreadable_rows(spark, str(tmp_path), "invoice_lines").collect()] == ["i3"]
    (tmp_path / "omni_customers.csv").write_text("master_id\na\n")
    with pytest.raises(ValueError, match="has no column"):
        read_table(spark, str(tmp_path), "omni_customers")
