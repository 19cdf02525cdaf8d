"""Allow or block web pages by their address.

A short list of rules decides the addresses it covers.  Those addresses are
also the labelled examples from which gradient-boosted trees learn, from
lexical features alone, to judge all others.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.text import fold_ascii
from tillsight.session import checkpoint_root

# Verdict, host and start of the path.
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]
LABEL_LIMIT = 200_000
FEATURES = ["url_length", "host_length", "path_length", "depth", "labels", "digit_share", "dash_share",
            "entropy", "parameters", "has_fragment", "suffix_share", "suffix_known"]


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return fold_ascii(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of length, rule and verdict."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"),
                            F.lit(v).alias("verdict"))) for v, h, p in rules]
    return F.array_max(F.array(*fits))


def lexical_features(rows: DataFrame) -> DataFrame:
    """Features of the whole address that need no labels."""
    url = F.coalesce(F.col("url"), F.lit(""))
    share = lambda pattern: F.regexp_count(url, F.lit(pattern)) / F.greatest(F.length(url), F.lit(1))
    letters = F.split(url, "")
    frequency = F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda x: x == c))
                            / F.greatest(F.length(url), F.lit(1)))
    entropy = F.aggregate(frequency, F.lit(0.0), lambda a, p: a - p * F.log2(p))
    return (rows.withColumn("url_length", F.length(url)).withColumn("host_length", F.length("host"))
            .withColumn("path_length", F.length("path"))
            .withColumn("depth", F.regexp_count("path", F.lit("/[^/]")))
            .withColumn("labels", F.regexp_count("host", F.lit(r"[^.]+")))
            .withColumn("digit_share", share("[0-9]")).withColumn("dash_share", share("[-_]"))
            .withColumn("entropy", F.when(url == "", 0.0).otherwise(entropy))
            .withColumn("parameters", F.regexp_count(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("[^&]+")))
            .withColumn("has_fragment", url.contains("#").cast("int"))
            .withColumn("suffix", F.substring_index("host", ".", -1)))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: list[tuple[str, str, str]] = RULES, label_limit: int = LABEL_LIMIT,
               trees: int = 20, depth: int = 4) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict`` and
    ``block_score`` (null where a rule decided).

    The longest fitting rule wins.  The trees are fitted on about
    ``label_limit`` labelled rows at most, drawn by hash.  Where the labels are
    all alike, everything else gets that verdict, and "allow" where there are
    none.  A null address has an empty host and path and is judged like any
    other; repeated rows are judged alike."""
    checkpoint_root(pages.sparkSession)
    slim = pages.select(F.col(id_col).alias("page"), F.col(url_col).cast("string").alias("url"))
    host, path = address_parts(F.col("url"))
    rows = slim.withColumn("host", host).withColumn("path", path)
    rows = rows.withColumn("hit", longest_rule(F.col("host"), F.col("path"), rules))
    labelled = rows.where("hit is not null").withColumn("label", (F.col("hit.verdict") == "block").cast("double"))
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    known = [F.col("hit.rule").alias("rule")]
    if len(counts) < 2:
        other = "block" if 1.0 in counts else "allow"
        return rows.select(F.col("page").alias(id_col), "host", "path", *known,
                           F.coalesce("hit.verdict", F.lit(other)).alias("verdict"),
                           F.lit(None).cast("double").alias("block_score"))
    share = min(1.0, label_limit / sum(counts.values()))
    sample = labelled.where(F.pmod(F.xxhash64("page", "url"), F.lit(1_000_000)) < share * 1_000_000)
    train = lexical_features(sample)
    overall = counts[1.0] / sum(counts.values())
    suffixes = train.groupBy("suffix").agg(
        ((F.sum("label") + 10 * overall) / (F.count("*") + 10)).alias("suffix_share"))

    def with_vector(table: DataFrame) -> DataFrame:
        table = (table.join(suffixes, "suffix", "left")
                 .withColumn("suffix_known", F.col("suffix_share").isNotNull().cast("int"))
                 .fillna(overall, ["suffix_share"]))
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)

    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7, subsamplingRate=1.0).fit(with_vector(train))
    settled = rows.where("hit is not null").withColumn("block_score", F.lit(None).cast("double"))
    judged = (model.transform(with_vector(lexical_features(rows.where("hit is null"))))
              .withColumn("block_score", vector_to_array("probability")[1]))
    columns = ["page", "host", "path", "hit", "block_score"]
    return settled.select(*columns).unionByName(judged.select(*columns)).select(
        F.col("page").alias(id_col), "host", "path", *known,
        F.coalesce("hit.verdict", F.when(F.col("block_score") > 0.5, "block").otherwise("allow")).alias("verdict"),
        "block_score")
