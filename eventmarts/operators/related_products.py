"""Products that the same users bought, from exact counts of common buyers.

A user with d products is a common buyer of about d * d / 2 pairs. Users'
products are dealt to baskets of bounded size, and every two baskets of a user
meet on their own. So the pairs of one heavy buyer are counted by many tasks,
and no task ever holds all products of a user. Few rows make many pairs, so
the meetings are dealt to tasks by the number of pairs that they will make.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.sources.layers import store_once

#: About so many products of a user lie in one basket.
BASKET = 64
#: About so many pairs of products are formed and counted by one task.
PAIRS = 500_000


def products_bought_together(events: DataFrame, k: int = 10, basket: int = BASKET) -> DataFrame:
    """For every product, the ``k`` others that most of its buyers bought too.

    ``events`` are clean events; only purchases with a product count. A user
    is the same in every run, and buying a product again changes nothing.
    """
    bought = events.where((F.col("event_type") == "purchase") & F.col("product_id").isNotNull())
    bought = store_once(bought.select("user_id", "product_id").distinct(), "bought-products")
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    pairs = common_buyers(bought, basket)
    both_ways = pairs.select(
        F.inline(F.array(
            F.struct(F.col("one").alias("product_id"), F.col("other").alias("related_product_id"), "common_buyers"),
            F.struct(F.col("other").alias("product_id"), F.col("one").alias("related_product_id"), "common_buyers"))))
    order = Window.partitionBy("product_id").orderBy(F.desc("common_buyers"), "related_product_id")
    ranked = both_ways.withColumn("related_rank", F.row_number().over(order).cast("long")).where(F.col("related_rank") <= k)
    return ranked.join(buyers, "product_id").select(
        "product_id", "related_rank", "related_product_id", "common_buyers", "buyers",
        (F.col("common_buyers") / F.col("buyers")).alias("share"))


def common_buyers(bought: DataFrame, basket: int = BASKET, pairs_per_task: int = PAIRS) -> DataFrame:
    """``one`` < ``other`` and their number of common buyers, from distinct users and products."""
    formed = bought.groupBy("user_id").count().agg(F.sum(F.col("count") * (F.col("count") - 1.0) / 2)).first()[0]
    tasks = math.ceil((formed or 1) / pairs_per_task) or 1
    sizes = bought.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / basket).cast("int").alias("baskets"))
    few = bought.join(sizes.where("baskets > 1"), "user_id", "left")
    own = F.when(F.col("baskets") > 1, F.pmod(F.xxhash64("product_id"), F.col("baskets")).cast("int")).otherwise(0)
    filled = few.groupBy("user_id", own.alias("basket")).agg(
        F.max("baskets").alias("baskets"), F.collect_list("product_id").alias("products"))
    # A basket goes to its meeting with every other one of the user; its meeting with itself is one of them.
    meetings = F.transform(F.sequence(F.lit(0), F.coalesce("baskets", F.lit(1)) - 1), lambda b: F.struct(
        F.least("basket", b).alias("low"), F.greatest("basket", b).alias("high")))
    dealt = filled.select("user_id", "basket", "products", F.inline(meetings)).repartition(tasks, "user_id", "low", "high")
    met = dealt.groupBy("user_id", "low", "high").agg(
        F.any_value(F.when(F.col("basket") == F.col("low"), F.col("products")), True).alias("left"),
        F.any_value(F.when(F.col("basket") == F.col("high"), F.col("products")), True).alias("right"))
    sides = met.where("left is not null and right is not null").select(
        "right", (F.col("low") == F.col("high")).alias("same"), F.explode("left").alias("a"))
    pairs = sides.select("a", "same", F.explode("right").alias("b")).where("a < b or not same")
    return pairs.groupBy(F.least("a", "b").alias("one"), F.greatest("a", "b").alias("other")).agg(
        F.count(F.lit(1)).alias("common_buyers"))
