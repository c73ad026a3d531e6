"""Placing documents on shards by weighted draws down a tree of regions, racks and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.storage import kept

#: Shards and their weights by region and rack.
Tree = dict[str, dict[str, dict[int, float]]]

SHARDS_PER_RACK, RACKS_PER_REGION = 4, 2
#: Documents of one shard that are numbered together.
BUCKET_ROWS = 50_000


def even_tree(shards: int) -> Tree:
    """``shards`` shards of equal weight in full regions of 2 x 4; what is left over opens one more region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        tree.setdefault(f"region{rack // RACKS_PER_REGION}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def _draw(key: str, children: dict, path: str) -> Column:
    """One of the children, each likely in proportion to its weight.

    Every child draws a waiting time at the rate of its weight, and the shortest wins. A draw depends only
    on the key, the child's path and its weight, so a changed weight moves keys only to or from that child.
    """
    times = []
    for name, child in children.items():
        if _weight(child) > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(f"{path}/{name}")), 11) + 0.5) / float(1 << 53)
            times.append(F.struct((-F.ln(uniform) / _weight(child)).alias("time"), F.lit(name).alias("name")))
    return F.array_min(F.array(*times))["name"]


def _by(column: str, choices: dict[str, Column]) -> Column:
    chosen = F.lit(None)
    for name, choice in choices.items():
        chosen = F.when(F.col(column) == name, choice).otherwise(chosen)
    return chosen


def place(docs: DataFrame, key: str, tree: Tree, prefix: str = "") -> DataFrame:
    """``docs`` with the columns ``region``, ``rack`` and ``shard``, each name after ``prefix``.

    The key and the tree alone decide. When weights change, rows move only into or out of the subtrees
    that hold the change; a new region takes rows only into itself. Rack names must differ between regions.
    """
    region, rack, shard = (prefix + level for level in ("region", "rack", "shard"))
    racks = {name: (f"{place_}/{name}", shards) for place_, racks in tree.items() for name, shards in racks.items()}
    return (docs.withColumn(region, _draw(key, tree, ""))
            .withColumn(rack, _by(region, {name: _draw(key, child, name) for name, child in tree.items()}))
            .withColumn(shard, _by(rack, {name: _draw(key, child, path) for name, (path, child) in racks.items()}).cast("int")))


def shard_documents(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's shard out of ``shards``, its place there and its shard if there were one more.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``law`` (``key``: the id and
    the number of shards decide), ``shard``, ``slot`` (from 0, without gaps in each shard), ``grown_shard``,
    ``region`` and ``rack``, one row per input row.

    A null text counts as empty. Rows with equal ids, null ids among them, share a shard and take
    neighbouring slots. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = kept(place(place(rows, "id", even_tree(shards)), "id", even_tree(shards + 1), "grown_"))
    # Slots are numbered in hash buckets of bounded size, each starting where the earlier ones end.
    buckets = F.greatest(F.lit(1), F.lit(-(-rows.count() // (shards * BUCKET_ROWS))))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("id"), buckets))
    counts = rows.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    place_in_bucket = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("id", "text_crc32", "size")) - 1
    return rows.withColumn("inside", place_in_bucket).join(starts, ["shard", "bucket"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("start") + F.col("inside")).cast("long").alias("slot"), "grown_shard", "region", "rack")
