"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.storage import stored


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node, root``: each linked node with the smallest node it reaches.

    ``links`` has two columns of one type, a link per row, in any direction and order.
    Nulls and self-links are ignored; a node without links to others is left out.

    Each turn hangs every node's larger neighbours, then its smaller ones, on the
    smallest node around it. The number of links never grows, and the number of turns
    grows with the logarithm of a component's size. Minima are combined before the
    shuffle, and the joins are plain ones that Spark can split at a hub.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    pairs = stored(pairs.where("a > b").distinct(), "components")
    before = _state(pairs)
    while True:
        both = pairs.union(pairs.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a > b").distinct()
        root = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(root, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", "m"))
        pairs = stored(small.where("a > b").distinct(), "components")
        after = _state(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        pairs.select("b", "b").distinct())
