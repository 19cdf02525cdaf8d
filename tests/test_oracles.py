"""Jobs against independent DuckDB SQL over the same tables."""

import pytest

from tests.helpers import assert_frames_match, duck
from tillsight.plans import cohorts, historical, lines, omnichannel, predicted, rfm
from tillsight.plans.sql import load

CASES = [
    ("rfm_metrics", rfm.rfm_metrics_job, ["customer_id"]),
    ("rfm_segmentation", rfm.rfm_segmentation, ["customer_id"]),
    ("customer_totals", historical.customer_totals_job, ["customer_id"]),
    ("historical_clv_tiers", historical.historical_clv_tiers, ["customer_id"]),
    ("population_rates", historical.population_rates_job, ["customers"]),
    ("repeat_rate_by_country", historical.repeat_rate_by_country, ["country"]),
    ("invoice_totals", lines.invoice_totals_job, ["invoice"]),
    ("analysis_date", lines.analysis_date, ["latest_purchase"]),
    ("outlier_limits", lines.outlier_limits_job, ["column_name"]),
    ("cancellation_summary", lines.cancellation_summary, ["customer_id"]),
    ("guest_sales_share", lines.guest_sales_share, ["country"]),
    ("lifetime_summary", predicted.lifetime_summary_job, ["customer_id"]),
    ("channel_mix_profile", omnichannel.channel_mix_profile, ["order_channel", "last_order_channel"]),
    ("cohort_retention", cohorts.cohort_retention, ["cohort_month", "months_since_first"]),
    ("cohort_revenue_retention", cohorts.cohort_revenue_retention, ["cohort_month", "months_since_first"]),
]


def _same_time_types(got, want):
    """Dates and timestamps as microsecond datetimes on both sides."""
    for c in want.columns:
        if str(want[c].dtype).startswith("datetime64"):
            want[c] = want[c].astype("datetime64[us]")
            got[c] = got[c].astype("datetime64[us]")
    return got, want


ODD_CASES = [c for c in CASES if c[0] in ("rfm_segmentation", "historical_clv_tiers",
                                          "lifetime_summary", "cancellation_summary",
                                          "cohort_retention", "cohort_revenue_retention")]


@pytest.mark.parametrize("name,job,keys", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, name, job, keys):
    """The copy with nulls, repeated rows and repeated keys."""
    from tests.conftest import data_dir

    odd = data_dir("odd")
    got = job(spark, odd).toPandas()
    want = duck(odd, load(name))
    assert_frames_match(*_same_time_types(got, want), keys)
