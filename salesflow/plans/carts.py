"""Cart listing pages: flattening, consistency checks and product revenue."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.session import new_work_dir, written

ITEM_FIELDS = ["id", "title", "price", "quantity", "total", "discountPercentage", "discountedTotal", "thumbnail"]
CART_FIELDS = ["id", "total", "discountedTotal", "userId", "totalProducts", "totalQuantity"]

#: Items of carts whose prefix trees one task builds; an item takes some hundred bytes for each that precedes it.
_ITEMS_PER_TASK = 100_000


def flatten_cart_items(pages: DataFrame) -> DataFrame:
    """One row per cart item, cart and page fields repeated; an empty cart gives one row."""
    carts = pages.select(F.explode("carts").alias("c"), "total", "skip", "limit")
    items = carts.select("*", F.posexplode_outer("c.products").alias("item_pos", "p"))
    return items.select(
        F.col("c.id").alias("carts__id"), F.col("item_pos").cast("int").alias("item_pos"),
        *[F.col(f"p.{f}").alias(f"carts__products__{f}") for f in ITEM_FIELDS],
        *[F.col(f"c.{f}").alias(f"carts__{f}") for f in CART_FIELDS if f != "id"],
        "total", "skip", "limit")


def distinct_carts(pages: DataFrame) -> DataFrame:
    """Every cart once: a page fetched twice repeats identical cart structs."""
    return pages.select(F.explode("carts").alias("c")).where(F.col("c").isNotNull()).distinct().select("c.*")


def cart_consistency_check(pages: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Stated item count, units and total of each distinct cart against its items.

    Sums run inside each cart's array with higher-order functions: no explode and
    no shuffle beyond the one that removes repeated carts.
    """
    c = distinct_carts(pages)
    items = F.coalesce(F.size("products"), F.lit(0))
    units = F.aggregate("products", F.lit(0).cast("long"),
                        lambda acc, p: acc + F.coalesce(p["quantity"], F.lit(0)).cast("long"))
    items_total = F.aggregate("products", F.lit(0.0).cast("double"),
                              lambda acc, p: acc + F.coalesce(p["total"], F.lit(0.0)))
    total_ok = F.round(F.abs(items_total - F.col("total")), 9) <= tolerance
    return c.select(
        F.col("id").alias("cart_id"), F.col("userId").alias("user_id"), items.cast("int").alias("items"),
        F.coalesce(units, F.lit(0)).alias("units"),
        F.coalesce(items == F.col("totalProducts"), F.lit(False)).alias("count_ok"),
        F.coalesce(F.coalesce(units, F.lit(0)) == F.col("totalQuantity"), F.lit(False)).alias("quantity_ok"),
        F.coalesce(total_ok, F.lit(False)).alias("total_ok"))


def cart_revenue_by_product(pages: DataFrame) -> DataFrame:
    """Units, carts, discounted and gross revenue per product over distinct carts.

    Two-level aggregation: per (product, cart) first, then per product, so counting
    carts needs no distinct aggregate and hot products are reduced map-side.
    """
    items = distinct_carts(pages).select(F.col("id").alias("cart_id"), F.explode("products").alias("p"))
    per_cart = (items.where(F.col("p.id").isNotNull())
                .groupBy(F.col("p.id").alias("product_id"), "cart_id")
                .agg(F.sum("p.quantity").alias("q"), F.sum("p.discountedTotal").alias("d"),
                     F.sum("p.total").alias("g")))
    return per_cart.groupBy("product_id").agg(
        F.sum("q").cast("long").alias("units"), F.count("cart_id").cast("long").alias("carts"),
        F.sum("d").alias("revenue"), F.sum("g").alias("gross"))


def top_cart_products(pages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with most units in carts; ties go to the smaller product id."""
    top = (cart_revenue_by_product(pages).orderBy(F.desc_nulls_last("units"), F.asc("product_id"))
           .limit(k).select("product_id", "units"))
    # At most k rows reach this window.
    w = Window.orderBy(F.desc_nulls_last("units"), F.asc("product_id"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def product_recommendations(pages: DataFrame, k: int = 10) -> DataFrame:
    """For each customer, the ``k`` products most similar to one in their carts that they lack.

    Two products are similar by the carts that hold both over those that hold either. Carts
    hold few products, so pairs are formed within each cart and counted map-side. Ties go to
    the smaller product id; products without a common cart are left out.
    """
    items = pages.select(F.explode("carts").alias("c")).select(
        F.col("c.id").alias("cart_id"), F.col("c.userId").alias("customer_id"), F.explode("c.products.id").alias("product_id"))
    items = items.where("product_id is not null and cart_id is not null")
    baskets = (items.groupBy("cart_id")
               .agg(F.collect_set("product_id").alias("held")))
    carts_with = baskets.select(F.explode("held").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("n"))
    pairs = (baskets.select("held", F.explode("held").alias("product_id"))
             .select("product_id", F.explode("held").alias("other")).where("product_id != other")
             .groupBy("product_id", "other").agg(F.count("*").alias("both")))
    similar = (pairs.join(carts_with, "product_id")
               .join(carts_with.select(F.col("product_id").alias("other"), F.col("n").alias("m")), "other")
               .select("product_id", "other", (F.col("both") / (F.col("n") + F.col("m") - F.col("both"))).alias("score")))
    owned = items.where("customer_id is not null").select("customer_id", "product_id").distinct()
    # Of a product's list, a customer who has h products needs the first k + h entries: k of them are new to
    # them and go before all later ones.
    similar = similar.withColumn("place", F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("score"), "other")))
    asking = owned.join(owned.groupBy("customer_id").agg(F.count("*").alias("h")), "customer_id")
    near = asking.join(similar, (asking["product_id"] == similar["product_id"]) & (F.col("place") <= F.col("h") + k))
    scored = near.groupBy("customer_id", "other").agg(F.max("score").alias("score"))
    new = scored.withColumnRenamed("other", "product_id").join(owned, ["customer_id", "product_id"], "left_anti")
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return (new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("customer_id", "rank", "product_id", "score"))


def frequent_product_sets(pages: DataFrame, min_carts: int = 3) -> DataFrame:
    """All sets of three or more products that at least ``min_carts`` carts hold completely.

    Spark's parallel FP-growth counts them: each group of products gets the carts that hold them as a
    prefix tree of its own. A task holds its trees in memory, so carts and products are dealt to more tasks
    the more items there are. Smaller carts hold no such set and are left out first.
    """
    items = pages.select(F.explode("carts").alias("c")).select(F.col("c.id").alias("cart_id"), F.explode("c.products.id").alias("product_id"))
    baskets = (items.where("cart_id is not null and product_id is not null").groupBy("cart_id")
               .agg(F.collect_set("product_id").alias("items")).where(F.size("items") >= 3))
    baskets = written(baskets.select("items"), new_work_dir(pages.sparkSession, "baskets"))
    carts, held = baskets.agg(F.count("*"), F.coalesce(F.sum(F.size("items")), F.lit(0))).first()
    if carts < min_carts:
        return pages.sparkSession.createDataFrame([], "products string, size int, carts bigint")
    parts = held // _ITEMS_PER_TASK + 1
    if parts > 1:
        baskets = baskets.repartition(parts)
    # The share is half a cart lower, so that rounding cannot raise the bound.
    growth = FPGrowth(itemsCol="items", minSupport=(min_carts - 0.5) / carts, numPartitions=parts)
    found = growth.fit(baskets).freqItemsets.where(F.size("items") >= 3)
    return found.select(F.array_join(F.sort_array("items").cast("array<string>"), ",").alias("products"),
                        F.size("items").alias("size"), F.col("freq").alias("carts"))
