"""What customers buy: products by segment, and products that go together."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.operators.cleaning import purchase_lines
from tillsight.plans.rfm import scored_customers
from tillsight.sources.tables import read_invoice_lines

# Sets whose counts one task adds up at a time, and invoices in one matrix.
BLOCK_SETS = 1024
CHUNK = 2_000


def segment_product_preferences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products per RFM segment with their reach there, and their lift: the reach
    against that among all customers with a segment.

    Lines are reduced to one row per customer and product where they are read, so
    neither a hot account nor a product that everybody buys gathers its lines."""
    lines = read_invoice_lines(spark, source_dir)
    customers = scored_customers(lines).select("customer_id", "segment")
    sizes = customers.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    everyone = sizes.agg(F.sum("customers")).first()[0] or 0
    bought = purchase_lines(lines).groupBy("customer_id", "stock_code").agg(F.min("description").alias("description"))
    buyers = (bought.join(customers, "customer_id").groupBy("segment", "stock_code")
              .agg(F.count(F.lit(1)).alias("buyers"), F.min("description").alias("description")))
    product = Window.partitionBy("stock_code")  # at most one row per segment
    reach = F.col("buyers") / F.col("customers")
    return buyers.join(F.broadcast(sizes), "segment").select(
        "segment", "stock_code", F.min("description").over(product).alias("description"), "buyers",
        reach.alias("reach"), (reach / (F.sum("buyers").over(product) / F.lit(everyone))).alias("lift"))


def least_count(share: float, total: int) -> int:
    """The smallest count that is at least this share of the total."""
    return max(1, math.ceil(Fraction(str(share)) * total))


def invoices_holding(baskets: DataFrame, sets: list[tuple[int, ...]], n_products: int) -> DataFrame:
    """Invoices that hold set ``i`` of ``sets`` (all of one size) and product ``j`` too,
    for products after the last one of the set.

    ``baskets`` has the product numbers of each invoice as ``items``.  A task adds up
    products of 0/1 matrices (invoices by sets, invoices by products) and returns only
    sums, so no list of sets is made for any invoice."""
    members = np.array(sets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(members), n_products), dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                items = batch.column(0).slice(at, CHUNK)
                held = np.zeros((len(items), n_products), dtype=np.float32)
                held[np.repeat(np.arange(len(items)), items.value_lengths()), items.flatten()] = 1
                whole = held[:, members[:, 0]]
                for column in members.T[1:]:
                    whole *= held[:, column]
                sums += (whole.T @ held).astype(np.int64)
        i, j = np.nonzero(sums)
        after = j > members[i, -1]
        i, j = i[after], j[after]
        yield pa.RecordBatch.from_pydict({"i": i.astype(np.int32), "j": j.astype(np.int32), "n": sums[i, j]})

    return (baskets.select("items").mapInArrow(count, "i int, j int, n long")
            .groupBy("i", "j").agg(F.sum("n").alias("n")))


def products_bought_together(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Sets of products that at least ``min_share`` of all invoices hold in full.

    Sets grow by one product a round, in the order of the codes, since no set is more
    common than the sets in it.  The driver holds the common sets only: their number
    depends on the share asked for, not on the number of invoices."""
    held = (purchase_lines(read_invoice_lines(spark, source_dir)).groupBy("invoice")
            .agg(F.collect_set("stock_code").alias("codes")).persist(StorageLevel.MEMORY_AND_DISK))
    invoices = held.count()
    least = least_count(min_share, invoices)
    each = held.select("invoice", F.explode("codes").alias("stock_code"))
    single = sorted(each.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).collect())
    numbers = spark.createDataFrame([(code, i) for i, (code, _) in enumerate(single)], "stock_code string, item int")
    baskets = (each.join(F.broadcast(numbers), "stock_code").groupBy("invoice").agg(F.collect_list("item").alias("items"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    found, sets = [], [(i,) for i in range(len(single))]
    while sets:
        grown = []
        for at in range(0, len(sets), BLOCK_SETS):
            block = sets[at:at + BLOCK_SETS]
            common = invoices_holding(baskets, block, len(single)).where(F.col("n") >= least).collect()
            grown += [((*block[i], j), n) for i, j, n in common]
        found += grown
        sets = [items for items, _ in grown]
    baskets.unpersist()
    held.unpersist()
    rows = [([single[i].stock_code for i in items], n, n / invoices,
             n / invoices / math.prod(single[i].n / invoices for i in items)) for items, n in found]
    return spark.createDataFrame(rows, "products array<string>, invoices long, share double, lift double")
