"""Groups of customers for campaigns: held-back controls, and groups found without rules."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.operators.scoring import rank_within_groups
from tillsight.plans.rfm import rfm_segmentation

MEASURES = ("recency", "frequency", "monetary")


def campaign_control_groups(spark: SparkSession, source_dir: str, one_in: int = 10, seed: int = 1) -> DataFrame:
    """One customer in ten of every segment held back as control, alike in spend.

    Customers are ordered by spend within their segment and cut into runs of ten;
    the seed, the segment and the run decide which place of a run is held back, so
    neither the order nor the division of the rows matters."""
    customers = rfm_segmentation(spark, source_dir).select("customer_id", "segment", "monetary")
    ranked = rank_within_groups(customers.withColumn("falling", -F.round("monetary", 2)), "segment",
                                ["falling", "customer_id"], "place")
    at = F.col("place") - 1
    drawn = F.pmod(F.xxhash64(F.lit(seed), "segment", F.floor(at / one_in)), F.lit(one_in))
    return ranked.select("customer_id", "segment", "monetary",
                         F.when(at % one_in == drawn, "control").otherwise("campaign").alias("arm"))


def customer_groups(spark: SparkSession, source_dir: str, k: int = 10, tries: int = 3) -> DataFrame:
    """Customers grouped by k-means over the logarithms of their measures, each
    scaled to 0..1; group 1 has the highest mean spend.

    The best of several starts counts, since one may end in a poor division."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    customers = rfm_segmentation(spark, source_dir).select("customer_id", *MEASURES, "segment")
    logs = {m: F.log(F.col(m) + (1 if m == "recency" else 0)) for m in MEASURES}
    ends = customers.agg(*[f(c).alias(f"{name}_{m}") for m, c in logs.items()
                           for name, f in (("low", F.min), ("high", F.max))]).first()
    if ends["low_recency"] is None:
        return customers.withColumn("group_id", F.lit(None).cast("int"))
    scaled = {f"_{m}": (c - ends[f"low_{m}"]) / ((ends[f"high_{m}"] - ends[f"low_{m}"]) or 1.0) for m, c in logs.items()}
    points = VectorAssembler(inputCols=list(scaled), outputCol="_point").transform(
        customers.withColumns(scaled)).drop(*scaled).persist()
    # K-means stores vectors of its own unless it is given a stored table, whose rows it
    # would convert again in every step; so it gets a selection.
    vectors = points.select("_point")
    fit = lambda seed: KMeans(k=k, featuresCol="_point", predictionCol="_group", seed=seed, maxIter=200, tol=1e-5).fit(vectors)
    points.count()
    with ThreadPool(tries) as pool:  # small steps of one start leave room for the others
        fits = pool.map(inheritable_thread_target(spark)(fit), range(tries))
    grouped = min(fits, key=lambda fit: fit.summary.trainingCost).transform(points).drop("_point")
    # As many rows as there are groups: one window over them all is small.
    order = (grouped.groupBy("_group").agg(F.avg("monetary").alias("_mean"))
             .select("_group", F.row_number().over(Window.orderBy(F.desc("_mean"), "_group")).alias("group_id")))
    return grouped.join(F.broadcast(order), "_group").select("customer_id", *MEASURES, "segment", "group_id")
