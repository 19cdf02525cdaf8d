"""What to offer a customer next: products that buyers of the same products have,
and products that many customers buy one after another."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.operators.cleaning import purchase_lines
from tillsight.plans.products import least_count
from tillsight.session import checkpoint_root
from tillsight.sources.tables import read_invoice_lines

# Products whose scores one task works out together, and customers in a group.  Every group
# gets the rates of all pairs of products, so small groups would move them often.
BLOCK_PRODUCTS = 1024
GROUP_CUSTOMERS = 100_000
CHUNK = 1_000


def bought_together(baskets: DataFrame, n_products: int, parts: int) -> DataFrame:
    """Customers who bought both products, for all pairs ``i``, ``j`` with any.

    ``baskets`` has the product numbers of each customer as ``items``.  A task
    adds up products of blocks of a 0/1 matrix (customers by products) and
    returns only sums, so no list of pairs is made for any customer.  Customers are
    dealt into ``parts``, each of which returns sums for all pairs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, sums = None, None

        def counted() -> pd.DataFrame:
            j, i = np.nonzero(sums)
            return pd.DataFrame({"i": i, "j": j + block * BLOCK_PRODUCTS, "both": sums[j, i]})

        for batch in batches:
            for number, rows in batch.groupby("block"):
                if number != block:
                    if block is not None:
                        yield counted()
                    block, sums = number, np.zeros((min(BLOCK_PRODUCTS, n_products - number * BLOCK_PRODUCTS),
                                                    n_products), dtype=np.int64)
                start = block * BLOCK_PRODUCTS
                for at in range(0, len(rows), CHUNK):
                    items = rows["items"].iloc[at:at + CHUNK]
                    held = np.zeros((len(items), n_products), dtype=np.float32)
                    held[np.repeat(np.arange(len(items)), items.map(len)), np.concatenate(items.to_list())] = 1
                    sums += (held[:, start:start + len(sums)].T @ held).astype(np.int64)
        if block is not None:
            yield counted()

    blocks = F.array_distinct(F.transform("items", lambda i: F.floor(i / BLOCK_PRODUCTS).cast("int")))
    return (baskets.select("items", F.explode(blocks).alias("block"), F.pmod(F.xxhash64("customer_id"), F.lit(parts)).alias("part"))
            .repartition("block", "part").sortWithinPartitions("block").select("block", "items")
            .mapInPandas(count, "i int, j int, both long")
            .groupBy("i", "j").agg(F.sum("both").alias("both")))


def best_of_block(n_products: int, k: int):
    """For one group of customers and one block of products: the ``k`` best
    products of the block for each customer, by mean ``follow``."""
    def score(customers: pd.DataFrame, follow: pd.DataFrame) -> pd.DataFrame:
        offers, scored = [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
        if len(customers) and len(follow):
            start = int(follow["block"].iloc[0]) * BLOCK_PRODUCTS
            width = min(BLOCK_PRODUCTS, n_products - start)
            rates = np.zeros((n_products, width))
            for i, js, values in zip(follow["i"], follow["js"], follow["rates"]):
                rates[i, js - start] = values
            for items in customers["items"]:
                scores = np.round(rates[np.sort(items)].sum(axis=0) / len(items), 9)
                scores[items[(items >= start) & (items < start + width)] - start] = 0
                best = np.argsort(-scores, kind="stable")[:k]
                best = best[scores[best] > 0]
                offers.append(start + best)
                scored.append(scores[best])
        ids = customers["customer_id"].to_numpy()[:len(offers) - 1]
        return pd.DataFrame({"customer_id": np.repeat(ids, [len(o) for o in offers[1:]]),
                             "product": np.concatenate(offers), "score": np.concatenate(scored)})

    return score


def product_recommendations(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products to offer each customer next.

    A product scores the share of buyers who also bought it, averaged over the
    products that the customer has; equal scores go by stock code.  Products
    the customer has are never offered, and service codes do not count."""
    lines = purchase_lines(read_invoice_lines(spark, source_dir)).where(F.col("stock_code").rlike("^[0-9]{5}"))
    # One row per product of the catalogue, numbered in the order of the codes.  Texts are made
    # distinct first, which lets most lines go where they are read.
    products = (lines.select("stock_code", "description").distinct()
                .groupBy("stock_code").agg(F.min("description").alias("description"))
                .withColumn("product", F.row_number().over(Window.orderBy("stock_code")) - 1)
                .persist(StorageLevel.MEMORY_AND_DISK))
    n_products = products.count()
    baskets = (lines.join(F.broadcast(products.select("stock_code", "product")), "stock_code")
               .groupBy("customer_id").agg(F.collect_set("product").alias("items")).persist(StorageLevel.MEMORY_AND_DISK))
    groups = -(-baskets.count() // GROUP_CUSTOMERS) or 1
    n_blocks = -(-n_products // BLOCK_PRODUCTS) or 1

    together = bought_together(baskets, n_products, groups).persist(StorageLevel.MEMORY_AND_DISK)
    buyers = together.where(F.col("i") == F.col("j")).select("i", F.col("both").alias("buyers"))
    block = F.floor(F.col("j") / BLOCK_PRODUCTS).cast("int")
    follow = (together.join(buyers, "i")
              .groupBy("i", block.alias("block")).agg(F.collect_list(F.struct("j", (F.col("both") / F.col("buyers")).alias("rate"))).alias("all"))
              .select("i", "block", F.col("all.j").alias("js"), F.col("all.rate").alias("rates"),
                      F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part")))
    asked = baskets.select("customer_id", "items", F.pmod(F.xxhash64("customer_id"), F.lit(groups)).cast("int").alias("part"),
                           F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
    best = (asked.groupBy("block", "part").cogroup(follow.groupBy("block", "part"))
            .applyInPandas(best_of_block(n_products, k), "customer_id long, product int, score double"))
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product")).cast("long")
    return (best.withColumn("place", place).where(F.col("place") <= k)
            .join(products.select("product", "stock_code", "description"), "product")
            .select("customer_id", "place", "stock_code", "description", "score"))


def next_purchases(asked: DataFrame, purchases: DataFrame) -> DataFrame:
    """``asked`` with ``end`` moved on to the first purchase of ``stock_code`` after it.

    Both are read together from the latest time to the earliest, so a customer with
    many purchases costs one sorted pass, however many sequences ask for them."""
    rows = (asked.withColumn("date", F.lit(None).cast("timestamp_ntz"))
            .unionByName(purchases.select("customer_id", "stock_code", F.lit(None).cast("array<string>").alias("products"),
                                          F.col("invoice_date").alias("end"), F.col("invoice_date").alias("date"))))
    # At equal times the question comes first: only later purchases count.
    falling = Window.partitionBy("customer_id", "stock_code").orderBy(F.desc("end"), F.col("date").isNotNull())
    return (rows.withColumn("end", F.last("date", ignorenulls=True).over(falling.rowsBetween(Window.unboundedPreceding, 0)))
            .where(F.col("products").isNotNull()).drop("date"))


def product_sequences(spark: SparkSession, source_dir: str, min_share: float = 0.03) -> DataFrame:
    """Sequences of products that at least ``min_share`` of all customers follow,
    each product bought strictly later than the one before.

    Sequences grow by one product a round.  For each customer and common sequence only
    the earliest time of its last product is kept, from which all longer ones follow: a
    customer goes on with every product last bought after that time.  These steps are
    counted where they are found; only those of common sequences are kept."""
    checkpoint_root(spark)
    purchases = (purchase_lines(read_invoice_lines(spark, source_dir)).where(F.col("invoice_date").isNotNull())
                 .select("customer_id", "stock_code", "invoice_date"))
    bought = (purchases.groupBy("customer_id", "stock_code")
              .agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    customers = bought.select("customer_id").distinct().count()
    least = least_count(min_share, customers)
    single = (bought.groupBy("stock_code").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least)
              .select(F.array("stock_code").alias("products"), "customers").checkpoint())
    # A fixed number of parts by customer keeps all cores at work in every round.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    common = (bought.join(F.broadcast(single.select(F.col("products")[0].alias("stock_code"))), "stock_code")
              .repartition(parts, "customer_id").persist(StorageLevel.MEMORY_AND_DISK))
    last = common.select("customer_id", "stock_code", "last")
    followed = common.select("customer_id", F.array("stock_code").alias("products"), F.col("first").alias("end"))
    shorter, found = single, None
    while True:
        start = F.slice("products", F.lit(1), F.size("products") - 1)
        steps = followed.join(last, "customer_id").where(F.col("last") > F.col("end")).drop("last")
        if found is not None:
            # What remains without the first product must be common too.
            rest = F.slice("products", F.lit(2), F.size("products") - 1)
            tried = (shorter.select("products", rest.alias("middle"))
                     .join(shorter.select(start.alias("middle"), F.element_at("products", -1).alias("stock_code")), "middle")
                     .select("products", "stock_code"))
            steps = steps.join(F.broadcast(tried), ["products", "stock_code"])
        grown = (steps.groupBy("products", "stock_code").agg(F.count(F.lit(1)).alias("customers"))
                 .where(F.col("customers") >= least)
                 .select(F.concat("products", F.array("stock_code")).alias("products"), "customers").checkpoint())
        before = shorter.select(F.col("products").alias("start"), F.col("customers").alias("customers_before"))
        rows = grown.join(before, start == F.col("start")).select(
            "products", "customers", (F.col("customers") / F.lit(customers)).alias("share"),
            (F.col("customers") / F.col("customers_before")).alias("next_share"))
        found = rows if found is None else found.unionByName(rows)
        if grown.isEmpty():
            common.unpersist()
            bought.unpersist()
            return found
        taken = grown.select(start.alias("products"), F.element_at("products", -1).alias("stock_code"))
        later = purchases.join(F.broadcast(taken.select("stock_code").distinct()), "stock_code")
        followed = (next_purchases(steps.join(F.broadcast(taken), ["products", "stock_code"]), later)
                    .select("customer_id", F.concat("products", F.array("stock_code")).alias("products"), "end").checkpoint())
        shorter = grown
