"""Frequent itemset mining and item co-occurrence over weighted baskets."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, posexplode

from hiringlake.operators.joins import look_up
from hiringlake.session import Scratch, materialize


def frequent_itemsets(baskets: DataFrame, min_support: int, max_size: int) -> DataFrame:
    """Return each ``itemset`` of up to ``max_size`` items with total weight >= ``min_support``.

    ``baskets`` must have sorted, distinct ``items`` and a ``weight``. Each pass extends only the
    frequent itemsets by one item, which avoids enumerating all subsets of a large basket. FP-growth
    has no size limit, so it would enumerate them all for a single large, frequent basket.
    """
    levels = []
    with Scratch() as scratch:
        frequent = _init_itemsets(baskets)
        for size in range(1, max_size + 1):
            candidates = _extend_itemsets(frequent)
            support = candidates.groupBy("itemset").agg(F.sum("weight").alias("weight"))
            levels.append(materialize(support.filter(col("weight") >= min_support)))
            if size == max_size or levels[-1].isEmpty():
                break
            frequent = look_up(
                candidates, levels[-1].select("itemset"), "itemset", spread_by=["items"]
            )
            # Materialize a level only if at least two later levels depend on it.
            if size + 1 < max_size:
                frequent = scratch.write(frequent.filter(F.size("items") > 0))
    return reduce(DataFrame.union, levels)


def pair_weights(baskets: DataFrame) -> DataFrame:
    """Sum the basket ``weight`` for each co-occurring item pair (``first``, ``second``).

    Basket size is bounded by the dictionary, regardless of data volume. Pairs are generated one
    item at a time and partially aggregated in each task, so only distinct pairs are shuffled.
    """
    second_item = explode(_remaining_items()).alias("second")
    exploded = baskets.select(
        "items", "weight", posexplode("items").alias("index", "first")
    )
    pairs = exploded.select("first", second_item, "weight")
    return pairs.groupBy("first", "second").agg(F.sum("weight").alias("weight"))


def _init_itemsets(baskets: DataFrame) -> DataFrame:
    return baskets.select(F.slice("items", 1, 0).alias("itemset"), "items", "weight")


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend ``itemset`` with each remaining item in turn, keeping only the ``items`` after it."""
    exploded = itemsets.select("*", posexplode("items").alias("index", "item"))
    itemset = array_append("itemset", col("item"))
    return exploded.select(
        itemset.alias("itemset"), _remaining_items().alias("items"), "weight"
    )


def _remaining_items() -> Column:
    return F.slice("items", col("index") + 2, F.size("items"))
