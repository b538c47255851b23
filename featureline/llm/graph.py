"""Connected components of a large graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.llm.storage import stored


def _pointing_down(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hang_higher_neighbours(edges: DataFrame) -> DataFrame:
    """Links every neighbour above a node to the least node around it."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _hang_lower_neighbours(edges: DataFrame) -> DataFrame:
    """Links a node and every neighbour below it to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.withColumnRenamed("m", "b")))


def components(edges: DataFrame, folder: str) -> DataFrame:
    """Every node of the edges (``a``, ``b``, long) with the least node it is
    connected to (``node``, ``component``).

    Two steps alternate: hanging higher, then lower neighbours on the least node
    around. Each keeps the components and makes the graph flatter, until all nodes
    hang on the least one, after a number of rounds that grows with the logarithm
    of the graph. Only minima are gathered per node, so a hub is no burden, and
    every round is written to ``folder``, so no lineage builds up.
    """
    now, before, step = stored(_pointing_down(edges), f"{folder}/0"), None, 0
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before, step = state, step + 1
        now = stored(_pointing_down(_hang_lower_neighbours(_pointing_down(_hang_higher_neighbours(now)))), f"{folder}/{step}")
