"""RFM score code and the rule set that names marketing segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment rules: (pattern over the two-character code "<recency><frequency>",
# segment name), tried in this order.  Together they cover each of the 25
# codes exactly once.
SEGMENT_RULES: tuple[tuple[str, str], ...] = (
    (r"[1-2][1-2]", "hibernating"),
    (r"[1-2][3-4]", "at_risk"),
    (r"[1-2]5", "cant_lose"),
    (r"3[1-2]", "about_to_sleep"),
    (r"33", "need_attention"),
    (r"[3-4][4-5]", "loyal_customers"),
    (r"41", "promising"),
    (r"51", "new_customers"),
    (r"[4-5][2-3]", "potential_loyalists"),
    (r"5[4-5]", "champions"),
)


def rfm_code(recency_score, frequency_score) -> Column:
    """Recency digit followed by frequency digit, e.g. '55'."""
    r = F.col(recency_score) if isinstance(recency_score, str) else recency_score
    f = F.col(frequency_score) if isinstance(frequency_score, str) else frequency_score
    return F.concat(r.cast("string"), f.cast("string"))


def segment_label(code, rules: Sequence[tuple[str, str]] = SEGMENT_RULES) -> Column:
    """Name the segment of a code: first rule whose pattern matches the whole
    code wins; a code no rule matches is kept as it is."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for pattern, label in rules:
        cond = c.rlike(rf"^(?:{pattern})\z")
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return c if expr is None else expr.otherwise(c)
