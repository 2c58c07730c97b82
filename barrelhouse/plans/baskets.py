"""Products that sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelhouse.session import new_work_dir
from barrelhouse.sources.sinks import refresh_stage

#: Different products of one invoice that a task pairs with as many others at most.
BLOCK_PRODUCTS = 1000


def products_bought_together(sales: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Each pair of products that an invoice holds, with the number of such invoices and the lift.

    ``sales`` has invoice_id, product_id and units; returns (units of 0 or less)
    do not count. Lift is how much more often the two meet than by chance. An
    invoice with very many products is cut into blocks by product, and each pair
    of blocks is joined on its own, so its pairs are spread over tasks. Pairs are counted
    within tasks before they are shuffled. What invoices hold is stored first, as both
    sides of the pairs and all counts read it.
    """
    held = refresh_stage(sales.where("units > 0").select("invoice_id", "product_id").distinct(),
                         f"{new_work_dir(sales.sparkSession, 'baskets')}/held")
    sizes = held.groupBy("invoice_id").agg(F.ceil(F.count(F.lit(1)) / block_products).alias("blocks"))
    held = held.join(sizes, "invoice_id").withColumn("block", F.pmod(F.xxhash64("product_id"), F.col("blocks")))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    one = held.select("invoice_id", F.col("product_id").alias("product_a"), F.col("block").alias("block_a"), others.alias("block_b"))
    other = held.select("invoice_id", F.col("product_id").alias("product_b"), F.col("block").alias("block_b"), others.alias("block_a"))
    pairs = one.join(other, ["invoice_id", "block_a", "block_b"]).where("product_a < product_b") \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("invoices_both"))

    counts = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("invoices"))
    invoices = sizes.agg(F.count(F.lit(1))).scalar()
    for side in "ab":
        pairs = pairs.join(counts.withColumnsRenamed({"product_id": f"product_{side}", "invoices": f"invoices_{side}"}),
                           f"product_{side}")
    lift = F.col("invoices_both").cast("double") * invoices / (F.col("invoices_a").cast("double") * F.col("invoices_b"))
    return pairs.select("product_a", "product_b", "invoices_both", "invoices_a", "invoices_b", lift.alias("lift"))
