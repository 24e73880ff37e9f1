"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Each step points all larger neighbours of a node at the smallest node around it, first over the
    neighbours above it and then over those below, so chains shorten quickly. Every step is a
    grouped minimum and a join, written to the shared scratch folder, so no node's neighbours and no
    component are ever gathered in one place. Links with a null end and self-links are ignored.
    """
    tree = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    tree = stored(tree, "components")
    while True:
        both = tree.unionByName(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        above = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        above = stored(above, "components")
        low = above.groupBy("u").agg(F.min("v").alias("low"))
        below = above.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        after = stored(below.unionByName(low.withColumnRenamed("low", "v")).distinct(), "components")
        roots = after.select(F.col("v").alias("u")).distinct()
        several = after.groupBy("u").count().where("count > 1").select("u")
        done = after.join(roots, "u", "left_semi").select("u").union(several).isEmpty()
        tree = after
        if done:
            return tree.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                tree.select("v", "v").distinct()
            )
