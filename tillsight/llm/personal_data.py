"""Personal data in texts: known formats first, then whatever stands where they do.

Emails, IP addresses, card and phone numbers are found by their format.  They
are the seeds of a bootstrapped extraction: the words before them become
patterns ("reach me at"), a pattern is trusted by the share of known values
among all identifier-like values that follow it, and a value by the patterns it
follows.  Trusted values are seeds of the next round.  Where a trusted value
follows a trusted pattern, it is reported as a span of kind ``context``.

All of it is done by Spark's own functions.  Offsets count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.text import written

KINDS = ["email", "ip", "card", "phone", "context"]

# Stand in for a dot between two labels and for a separator between two digits,
# so that the patterns below need no repeated groups, which fail on long texts.
DOT, JOINT = "\ue001", "\ue000"
EMAIL = (rf"(?:\G|(?<![A-Za-z0-9._%+{DOT}-]))[A-Za-z0-9._%+{DOT}-]++"
         rf"@[A-Za-z0-9-]++{DOT}[A-Za-z0-9{DOT}-]*+")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = rf"(?<![0-9{JOINT}])[0-9][0-9{JOINT}]{{13,}}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Anything that looks like an identifier: a run of six characters or more with a
# digit or an @ in it.
VALUE = r"(?<![A-Za-z0-9_@.+/-])(?=[A-Za-z0-9_@.+/-]{6})[A-Za-z_.+/-]*+[0-9@][A-Za-z0-9_@.+/-]*+"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
SPANS = "array<struct<start:int,kind:int,end:int,value:string,before:string>>"
CONTEXT_CHARS = 80
BLOCK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def sums_before(numbers: Column) -> Column:
    """For each number the sum of all before it.  Growing an array copies it, so
    sums run within blocks, and over the blocks' totals."""
    def run(start: Column, values: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    def add_up(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, n: a + n))
        starts = F.slice(run(F.lit(0), totals), F.lit(1), F.size(blocks))
        return F.flatten(F.zip_with(blocks, starts, lambda b, start: F.slice(run(start, b), F.lit(1), F.size(b))))

    return bound(numbers, lambda n: bound(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(n), F.lit(1)), F.lit(BLOCK)), lambda at: F.slice(n, at, F.lit(BLOCK))), add_up))


def find(text: Column, pattern: str, kind: int) -> Column:
    """Matches of a pattern as structs of ``start``, ``kind``, ``end``,
    ``value`` and the text ``before`` (since the previous match)."""
    pieces = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))

    def span(piece: Column, at: Column) -> Column:
        gap, value = piece["0"], piece["1"]
        start = at + F.length(gap)
        return F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(value)).alias("end"),
                        value.alias("value"), F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"))

    # After the last match there is a gap without a value.
    size = lambda piece: F.length(piece["0"]) + F.coalesce(F.length(piece["1"]), F.lit(0))
    spans = bound(pieces, lambda every: F.zip_with(every, sums_before(F.transform(every, size)), span))
    return F.filter(spans, lambda s: s["value"].isNotNull())


def known_formats(text: Column) -> Column:
    """All spans with a known format, and all identifier-like values (kind 4)."""
    none = F.array().cast(SPANS)
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    plain = F.regexp_replace(text, f"[{DOT}{JOINT}]", "\ufffd")
    dotted = F.regexp_replace(plain, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", DOT)
    joined = F.regexp_replace(plain, r"(?<=[0-9])[\x20-](?=[0-9])", JOINT)
    has_digit = text.rlike("[0-9]")
    emails = F.when(text.contains("@"), find(dotted, EMAIL, 0)).otherwise(none)
    ips = F.filter(F.when(has_digit, find(text, IP, 1)).otherwise(none),
                   lambda s: s["value"].rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}\z"))
    cards = F.filter(F.when(has_digit, find(joined, CARD, 2)).otherwise(none),
                     lambda s: F.length(digits(s)).between(14, 19) & F.call_function("luhn_check", digits(s)))
    phones = F.filter(F.when(text.contains("+"), find(text, PHONE, 3)).otherwise(none),
                      lambda s: F.length(digits(s)).between(10, 15))
    values = F.when(has_digit | text.contains("@"), find(text, VALUE, 4)).otherwise(none)
    return F.concat(emails, ips, cards, phones, values)


def instances(found: DataFrame) -> DataFrame:
    """Known spans and the identifier-like values outside them, each with its
    value and the two words before it."""
    words = F.regexp_extract(F.lower("s.before"), r"([^\s]+\s+[^\s]+)\s*$", 1)
    rows = (found.select("doc", "text_hash", F.explode("spans").alias("s"))
            .select("doc", "text_hash", "s.start", "s.kind", "s.end", F.lower("s.value").alias("value"),
                    F.regexp_replace(words, r"\s+", " ").alias("pattern"))
            .distinct())
    text = Window.partitionBy("doc", "text_hash")
    known = F.col("kind") < 4
    before = F.max(F.when(known, F.col("end"))).over(text.orderBy("start", "kind"))
    after = F.min(F.when(known, F.col("start"))).over(text.orderBy(F.desc("start"), "kind"))
    return (rows.withColumn("before", before).withColumn("after", after)
            .where(known | ((F.coalesce("before", F.lit(0)) <= F.col("start"))
                            & (F.coalesce("after", F.col("end")) >= F.col("end"))))
            .where("pattern <> ''").drop("before", "after"))


def trusted_patterns(graph: DataFrame, seeds: DataFrame, min_values: int, min_share: float) -> DataFrame:
    """Patterns with at least ``min_values`` known values, which must be at
    least ``min_share`` of the values that follow the pattern."""
    return (graph.join(seeds.withColumn("known", F.lit(1)), "value", "left").groupBy("pattern")
            .agg(F.count("known").alias("n_known"), F.count("*").alias("n"))
            .where((F.col("n_known") >= min_values) & (F.col("n_known") >= min_share * F.col("n")))
            .select("pattern", (F.col("n_known") / (F.col("n") + 1)).alias("trust")))


def discover(spread: DataFrame, rounds: int, min_values: int, min_share: float, min_trust: float) -> DataFrame:
    """Instances of unknown format whose value and pattern are trusted."""
    graph = written(spread.select("pattern", "value").distinct(), "pattern_graph")
    seeds = written(spread.where("kind < 4").select("value").distinct(), "seed_values")
    for _ in range(rounds):
        patterns = trusted_patterns(graph, seeds, min_values, min_share)
        doubt = F.exp(F.sum(F.log(1 - F.col("trust"))))
        values = (graph.join(patterns, "pattern").groupBy("value").agg((1 - doubt).alias("trust"))
                  .where(F.col("trust") >= min_trust).select("value"))
        seeds = written(seeds.union(values).distinct(), "seed_values")
    patterns = trusted_patterns(graph, seeds, min_values, min_share).select("pattern")
    return spread.where("kind = 4").join(patterns, "pattern").join(seeds, "value", "left_semi")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined, by start, then kind."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 2,
                       min_values: int = 3, min_share: float = 0.5, min_trust: float = 0.5) -> DataFrame:
    """One row per document: id, ``known`` and ``discovered`` spans (arrays of
    structs ``start``, ``kind``, ``end``; kinds as numbered by ``KINDS``).

    A null text counts as empty and has no spans.  Repeated rows have the same
    spans each.  An empty table gives an empty result."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = written(docs.select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("text_hash"),
                                known_formats(text).alias("spans")), "personal_data")
    spread = written(instances(found), "identifier_instances")
    new = (discover(spread, rounds, min_values, min_share, min_trust)
           .groupBy(F.col("doc").alias("d"), F.col("text_hash").alias("h"))
           .agg(F.collect_set(F.struct("start", "kind", "end")).alias("discovered")))
    places = F.transform(F.filter("spans", lambda s: s["kind"] < 4),
                         lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return (found.join(new, F.col("doc").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left")
            .select(F.col("doc").alias(id_col), F.array_sort(places).alias("known"),
                    F.coalesce("discovered", F.array().cast("array<struct<start:int,kind:int,end:int>>")).alias("discovered")))
