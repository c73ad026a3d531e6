"""Connected components over links between ids, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.storage import kept


#: Links that one partition holds; few links then need few files and few tasks in every step.
PARTITION_LINKS = 100_000


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with the smallest id that the node is linked with."""
    smallest = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(smallest, "node")


def components(links: DataFrame) -> DataFrame:
    """Nodes (``node``) with the smallest id they can reach (``component``), from links (``a``, ``b``).

    Alternates large-star and small-star steps until the edges form stars. Minima combine before each
    shuffle and every other step is a join, so adaptive execution can split a node with very many links.
    Roots of components, nodes without links and links with a null end are left out.
    """
    edges = kept(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                 .distinct())
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return edges.select("node", F.col("other").alias("component"))
        seen, parts = mark, -(-mark[0] // PARTITION_LINKS)
        edges = edges.coalesce(parts)
        both = edges.select(F.explode(F.array(F.struct("node", "other"), F.struct(F.col("other").alias("node"), F.col("node").alias("other")))).alias("x")).select("x.*")
        large = (_to_smallest(both).where("other > node")
                 .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())
        both = _to_smallest(large).select(F.explode(F.array(
            F.struct("node", F.col("least").alias("other")), F.struct(F.col("other").alias("node"), F.col("least").alias("other")))).alias("x"))
        edges = kept(both.select("x.*").where("node != other").distinct().coalesce(parts))
