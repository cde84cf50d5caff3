"""Level-wise mining of bounded-size itemsets, extending frequent sets one item at a time.

Spark's FP-growth has no itemset size limit, so a few very large baskets can make it enumerate
exponentially many sets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.runtime import materialise, union_all


def frequent_itemsets(
    purchases: DataFrame, min_percent: float, max_size: int
) -> DataFrame:
    """Find sets of 2 to `max_size` items that occur in at least `min_percent` percent of baskets.

    Expects `basket` and `item`. Returns `items` (sorted ascending), `baskets`, `support` and `lift`.
    """
    purchases = materialise(purchases.select("basket", "item").dropna().distinct())
    basket_count = purchases.agg(F.count_distinct("basket")).first()[0]
    is_frequent = F.col("baskets") * 100 >= basket_count * min_percent
    support = F.try_divide("baskets", F.lit(basket_count))

    frequent_items = (
        purchases.groupBy("item").agg(F.count("*").alias("baskets")).where(is_frequent)
    )
    frequent_items = materialise(
        frequent_items.select("item", support.alias("own_support"))
    )
    candidates = _extend_itemsets(
        _distinct_baskets(purchases.join(frequent_items, "item", "left_semi"))
    )
    itemset_dfs = []
    for _ in range(2, max_size + 1):
        candidates = _extend_itemsets(candidates)
        counts = candidates.groupBy("items").agg(F.sum("copies").alias("baskets"))
        itemset_dfs.append(materialise(counts.where(is_frequent)))
        if itemset_dfs[-1].isEmpty():
            break
        candidates = candidates.join(itemset_dfs[-1], "items", "left_semi")

    exploded_df = (
        union_all(itemset_dfs)
        .withColumn("item", F.explode("items"))
        .join(frequent_items, "item")
    )
    return exploded_df.groupBy("items", "baskets").agg(
        support.alias("support"), (support / F.product("own_support")).alias("lift")
    )


def _distinct_baskets(purchases: DataFrame) -> DataFrame:
    """Deduplicate baskets by content. The arrays stay small, as they hold only frequent items."""
    baskets = purchases.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("rest")
    )
    deduped_df = materialise(baskets.groupBy("rest").agg(F.count("*").alias("copies")))
    return deduped_df.withColumn("items", F.slice("rest", 1, 0))


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one item, emitting a row for each later item in its basket."""
    exploded_df = itemsets.select("*", F.posexplode("rest").alias("index", "item"))
    return exploded_df.select(
        F.concat("items", F.array("item")).alias("items"),
        F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        "copies",
    )
