"""Omnichannel customer extract: validation, typed ingest, quarantine and
merging of change extracts.

Validation of one row: every non-null date text is a valid 'YYYY-MM-DD',
last_order_date is not before first_order_date, and no order count or spend
is negative.  A customer is rejected with all its rows when it has two
different rows or any invalid row.  Rows repeated in full count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import naive_literal, parse_iso_date
from tillsight.schemas import OMNI_CUSTOMERS, OMNI_MEASURES
from tillsight.sources.tables import UNREADABLE

DATE_COLUMNS = [f.name for f in OMNI_CUSTOMERS.fields if "date" in f.name]
CUSTOMER_COLUMNS = [f.name for f in OMNI_CUSTOMERS.fields]


def _bad_date() -> F.Column:
    bad = F.lit(False)
    for c in DATE_COLUMNS:
        bad = bad | (F.col(c).isNotNull() & parse_iso_date(c).isNull())
    return bad


def _reversed() -> F.Column:
    return F.coalesce(parse_iso_date("last_order_date") < parse_iso_date("first_order_date"),
                      F.lit(False))


def _negative() -> F.Column:
    neg = F.lit(False)
    for c in OMNI_MEASURES:
        neg = neg | F.coalesce(F.col(c) < 0, F.lit(False))
    return neg


def row_problem() -> F.Column:
    """Reason a single row is invalid (first rule broken), null when valid."""
    return (F.when(_bad_date(), F.lit("invalid date"))
            .when(_reversed(), F.lit("last order before first order"))
            .when(_negative(), F.lit("negative order count or spend")))


def typed(df: DataFrame) -> DataFrame:
    """Date columns (names containing 'date') as naive timestamps at 00:00."""
    return df.withColumns({c: parse_iso_date(c) for c in DATE_COLUMNS})


def _distinct_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows with the first rule each breaks (``_problem``); a value that
    the extract holds in no readable form breaks one too."""
    unreadable = F.col(UNREADABLE) if UNREADABLE in raw.columns else F.lit(None).cast("string")
    return raw.select(*CUSTOMER_COLUMNS, F.coalesce(unreadable, row_problem()).alias("_problem")).distinct()


def _per_customer(rows: DataFrame) -> DataFrame:
    """One row per master_id: its number of distinct rows, whether any is
    invalid, and its largest row (the only one when ``_rows`` is 1; a max
    rather than a first, so a recomputed task picks the same row).

    A hash aggregate (combined map-side), so a master_id with very many rows
    never has to fit in one task, as a window by master_id would require."""
    return rows.groupBy("master_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("_problem").isNotNull().cast("int")).alias("_any_problem"),
        F.max(F.struct(*CUSTOMER_COLUMNS[1:])).alias("_row"))


def ingest_customers(raw: DataFrame) -> DataFrame:
    """One typed row per valid master_id."""
    ok = (_per_customer(_distinct_rows(raw))
          .where((F.col("_rows") == 1) & (F.col("_any_problem") == 0))
          .select("master_id", "_row.*"))
    return typed(ok.select(*CUSTOMER_COLUMNS))


def quarantine_customers(raw: DataFrame) -> DataFrame:
    """Distinct rows of rejected master_ids with the first rule they break."""
    rows = _distinct_rows(raw)
    rejected = (_per_customer(rows).where((F.col("_rows") > 1) | (F.col("_any_problem") == 1))
                .select("master_id", "_rows"))
    # Rejected ids are few next to the rows; adaptive execution broadcasts
    # them when small and splits a hot id otherwise.
    bad = rows.join(rejected, "master_id")
    reason = (F.when(F.col("_rows") > 1, F.lit("conflicting rows for one customer"))
              .otherwise(F.coalesce(F.col("_problem"), F.lit("another row of this customer is invalid"))))
    return bad.select("master_id", "first_order_date", "last_order_date", *OMNI_MEASURES,
                      reason.alias("reason"))


def initial_state(customers: DataFrame) -> DataFrame:
    """Typed customers as a change-tracking table (no change applied yet)."""
    return (customers.withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
            .withColumn("_changed_at", F.lit(None).cast("timestamp_ntz"))
            .withColumn("_deleted", F.lit(False)).withColumn("_conflict", F.lit(False)))


def apply_changes(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply raw change extracts to a change-tracking customer table.

    The table keeps, per master_id, the time of its latest applied change
    (``_changed_at``) and a delete marker, so an older extract arriving late
    never overrides a newer one.  Rules: rows repeated in full count once;
    upserts failing validation are ignored; per master_id the change with
    the latest time wins; at equal times a delete wins over an upsert; two
    different upserts at the same latest time are marked as ``_conflict``, which
    a later change settles and :func:`current_customers` refuses.
    """
    fields = CUSTOMER_COLUMNS[1:]
    ups = updates.distinct()
    is_delete = F.col("change") == F.lit("delete")
    ups = ups.where(is_delete | ((F.col("change") == F.lit("upsert")) & row_problem().isNull()))
    changes = typed(ups).select(
        "master_id", *[F.when(~is_delete, F.col(c)).alias(c) for c in fields],
        F.col("extracted_at").alias("_t"), is_delete.alias("_del"),
        F.when(~is_delete, F.col("extracted_at")).alias("_upd"), F.lit(False).alias("_open"))
    current = state.select("master_id", *fields, F.col("_changed_at").alias("_t"),
                           F.col("_deleted").alias("_del"), F.col("updated_at").alias("_upd"),
                           F.col("_conflict").alias("_open"))
    row = F.struct(*fields, F.col("_upd").alias("_upd"))
    # First per (master_id, change time), then the latest time per master_id:
    # two hash aggregates, so one master_id with very many changes is
    # combined map-side rather than sorted in a single task.
    per_time = (current.unionByName(changes)
                .groupBy("master_id", "_t")
                .agg(F.max(F.col("_del").cast("int")).alias("_anydel"),
                     F.min(F.when(~F.col("_del"), F.struct(*fields))).alias("_lowest"),
                     F.max(F.when(~F.col("_del"), F.struct(*fields))).alias("_highest"),
                     F.max(F.when(~F.col("_del"), row)).alias("_row"), F.max("_open").alias("_open"))
                # Upserts at one time disagree exactly when their smallest and
                # largest rows differ; no distinct count is needed.
                .withColumn("_conflict", (F.col("_anydel") == 0)
                            & (F.col("_open") | ~F.col("_lowest").eqNullSafe(F.col("_highest"))))
                .drop("_lowest", "_highest", "_open"))
    # Structs order field by field: a known time beats none, then the later
    # time wins; (master_id, _t) is unique here, so later fields never decide.
    latest = F.max(F.struct(F.col("_t").isNotNull().alias("_known"), F.col("_t").alias("_tmax"),
                            "_anydel", "_conflict", "_row"))
    decided = (per_time.groupBy("master_id").agg(latest.alias("_top"))
               .select("master_id", "_top._tmax", "_top._anydel", "_top._conflict", "_top._row"))
    deleted = F.col("_anydel") == 1
    return decided.select(
        "master_id", *[F.when(~deleted, F.col(f"_row.{c}")).alias(c) for c in fields],
        F.when(~deleted, F.col("_row._upd")).alias("updated_at"),
        F.col("_tmax").alias("_changed_at"), deleted.alias("_deleted"), "_conflict")


def current_customers(state: DataFrame) -> DataFrame:
    """The customers of a change-tracking table that are not deleted; fails
    where two different upserts share a customer's latest change time."""
    if state.where("_conflict").limit(1).count():
        raise ValueError("two different upserts of one customer share the latest extract time")
    return state.where(~F.col("_deleted")).select(*CUSTOMER_COLUMNS, "updated_at")


def merge_updates(customers: DataFrame, updates: DataFrame, as_of=None) -> DataFrame:
    """Customers after applying change extracts (optionally only those with
    ``extracted_at <= as_of``); customers without a change keep their row
    with a null ``updated_at``.  Re-applying the same extracts gives the same
    table."""
    if as_of is not None:
        updates = updates.where(F.col("extracted_at") <= naive_literal(as_of))
    return current_customers(apply_changes(initial_state(customers), updates))
