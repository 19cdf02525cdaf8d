"""Jobs that also write their outputs: tables, CSV audiences, quarantines,
versioned upserts."""

import csv
import glob

from tillsight.plans import history, omnichannel, predicted, rfm
from tillsight.session import work_path


def _csv_rows(folder):
    """Header and data rows of a CSV export folder; every part file must
    start with the same header."""
    header, rows = None, []
    for part in sorted(glob.glob(f"{folder.replace('file:', '')}/part-*.csv")):
        with open(part, newline="") as fh:
            lines = list(csv.reader(fh))
        if not lines:
            continue
        assert header is None or lines[0] == header
        header = lines[0]
        rows += lines[1:]
    return [header, *rows] if header else []


def test_segment_table_and_audience(spark, sf0001):
    base = work_path(spark, "test-sinks")
    table = rfm.rfm_segmentation(spark, sf0001, table_path=f"{base}/segments",
                                 audience_path=f"{base}/audience", audience_segment="need_attention")
    rows = _csv_rows(f"{base}/audience")
    assert rows[0] == ["customer_id"]
    want = table.where("segment = 'need_attention'").count()
    assert len(rows) - 1 == want > 0


def test_empty_audience_still_has_header(spark, sf0001):
    base = work_path(spark, "test-sinks")
    rfm.export_segment_audience(spark, sf0001, "no_such_segment", csv_path=f"{base}/empty")
    assert _csv_rows(f"{base}/empty") == [["customer_id"]]


def test_profile_upsert_twice_is_stable(spark, sf0001):
    path = work_path(spark, "test-profile")
    first = predicted.customer_value_profile(spark, sf0001, profile_path=path)
    n = first.count()
    second = predicted.customer_value_profile(spark, sf0001, profile_path=path)
    assert second.count() == n
    assert second.select("customer_id").distinct().count() == n


def test_snapshots_partitioned_and_quarantines(spark, sf0001):
    base = work_path(spark, "test-sinks")
    snaps = rfm.monthly_rfm_snapshots(spark, sf0001, table_path=f"{base}/snapshots")
    assert snaps.select("snapshot_date").distinct().count() > 1
    omnichannel.ingest_omnichannel(spark, sf0001, f"{base}/omni", f"{base}/omni_rejects")
    history.ingest_workbooks(spark, sf0001, f"{base}/lines", f"{base}/sheet_rejects")
    assert spark.read.parquet(f"{base}/sheet_rejects").count() == \
        history.quarantine_sheet_rows(spark, sf0001).count()
