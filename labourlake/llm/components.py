"""Connected components by alternating star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from labourlake.llm.scratch import ScratchTables


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    return links.union(links.select("other", "node"))


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(
        F.min(F.least("node", "other")).alias("least"), count("*").alias("degree")
    )


def connected_components(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """`node` and `component`, the least node it can reach, for every node that is not that one itself.

    `edges` has two integer columns. The rounds grow with the logarithm of the longest path. A
    node's neighbours are only aggregated or joined to a saved table, so that hubs can be split.
    """
    pairs = edges.toDF("a", "b").filter("a != b")
    links = scratch.save(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS other").distinct()
    )
    while True:
        least = scratch.save(_find_min_neighbours(_symmetrise_edges(links)))
        if least.filter("least < node AND degree > 1").isEmpty():
            return links.toDF("node", "component")
        large = links.join(
            least.withColumnRenamed("node", "other"), "other"
        ).selectExpr("node", "least AS other")
        large = scratch.save(large.distinct())
        least = scratch.save(_find_min_neighbours(large))
        small = (
            large.join(least, "node").filter("other != least").select("other", "least")
        )
        links = scratch.save(
            small.union(least.select("node", "least")).toDF("node", "other").distinct()
        )
