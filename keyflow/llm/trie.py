"""The trie of conversation beginnings: which conversations share their first turns, and what sharing them saves.

Every conversation is a path of turns. Paths are sorted into range partitions, where the conversations below a node are
neighbours. A node that lies in one partition alone is finished there. Only the nodes on the paths that split two partitions, the
skeleton, go on from one partition into the next. Each partition adds its part of such a node, and the parts are
summed. What a node counts is split so that each part is known in one partition: a child and a distinct turn count where they begin, a
leaf where it ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.mixing import word_count
from keyflow.llm.ordering import PARTITION_BITS, in_order, piece
from keyflow.llm.storage import kept
from keyflow.session import ship_package

#: Nodes returned in one batch.
BATCH_NODES = 10_000
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def ordered_paths(conversations: DataFrame, conversation_ids: DataFrame | None = None) -> DataFrame:
    """Each conversation with its ``path``, one digest a turn, and the ``words`` of each turn, in the order of the paths.

    ``conversations`` holds ``conv_id``, ``turn``, ``role`` and ``text``. Turns without a number come first; equal numbers are
    ordered by role and text digest, and repeated rows are turns of their own. A null role or text is empty; rows without a ``conv_id`` belong
    to no conversation. ``conversation_ids`` (``conv_id``) adds conversations that may have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32).alias("digest"),
        word_count(text).alias("words"))
    if conversation_ids is not None:
        alone = conversation_ids.where("conv_id is not null").select("conv_id").distinct()
        turns = turns.unionByName(alone, allowMissingColumns=True)
    # Rows without a digest only name their conversation.
    turn = F.when(F.col("digest").isNotNull(), F.struct("turn", "role", "digest", "words"))
    paths = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return in_order(paths.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.words").alias("words")), "path", "conv_id")


def _shared(a: Column, b: Column) -> Column:
    """Turns that two paths share at their beginning; -1 if one of the paths is missing."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(a.isNull() | b.isNull(), -1).when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


def _splitters(paths: DataFrame) -> DataFrame:
    """For each partition, down to which depth its first path is shared with the one before and its last with the one after."""
    ends = paths.groupBy("shard").agg(F.min_by("path", "at").alias("first"), F.max_by("path", "at").alias("last"))
    by_shard = Window.orderBy("shard")
    return ends.select("shard", _shared(F.lag("last").over(by_shard), F.col("first")).alias("before"),
                       _shared(F.col("last"), F.lead("first").over(by_shard)).alias("after"))


class _Node:
    """A node that is open while its conversations are read."""

    def __init__(self, digest, depth: int, words: int, begun: bool) -> None:
        self.digest, self.depth, self.words, self.begun = digest, depth, words, begun
        self.conv_id, self.childless = None, False
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.children: list[tuple] = []

    def add(self, conv_id, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


def _close(stack: list[_Node], goes_on: bool) -> list[tuple]:
    """Take the deepest node off the stack and count it in its parent; the rows that are then complete."""
    node = stack.pop()
    whole = not (node.begun or goes_on)
    # Conversations that end at a node come before those that go on, so the last one read tells whether any goes on.
    node.n_leaves += node.childless and not goes_on
    node.saved += node.words * (node.n_convs - (not node.begun))
    name = node.digest.hexdigest()
    done = [(*child, None if whole else name, node.conv_id if whole else None) for child in node.children]
    row = (name, whole, node.conv_id, node.depth, node.n_convs, node.n_children, node.n_leaves, node.saved)
    if not stack:
        return [*done, (*row, None, None)]
    parent = stack[-1]
    parent.add(node.conv_id, node.n_convs)
    parent.n_children += not node.begun
    parent.n_leaves += node.n_leaves
    parent.saved += node.saved
    if parent.begun:
        return [*done, (*row, parent.digest.hexdigest(), None)]
    parent.children.append(row)
    return done


def _shard_nodes(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """The nodes of one partition, from its conversations in the order of their paths."""
    stack: list[_Node] = []
    last, after = [], -1
    for number, (conv_id, path, words, before, after) in enumerate(rows):
        same = next((i for i, (a, b) in enumerate(zip(last, path)) if a != b), min(len(last), len(path)))
        while len(stack) > same + 1:
            yield _close(stack, False)
        for depth in range(len(stack), len(path) + 1):
            digest = stack[-1].digest.copy() if depth else hashlib.sha256()
            if depth:
                digest.update(path[depth - 1].encode())
                stack[-1].childless = False
            stack.append(_Node(digest, depth, words[depth - 1] if depth else 0, number == 0 and depth <= before))
        stack[-1].add(conv_id, 1)
        stack[-1].childless = True
        last = path
    while stack:
        yield _close(stack, len(stack) - 1 <= after)


def trie_nodes(paths: DataFrame) -> DataFrame:
    """Every node of the trie of ``ordered_paths``: each distinct sequence of first turns, from the root that has none.

    * ``node_id``: digest of the sequence; ``conv_id``: the smallest conversation that starts with it; ``depth``: its turns;
    * ``parent_conv_id``: the parent's ``conv_id``, null for the root;
    * ``n_convs``: conversations that start with it; ``n_children``; ``n_leaves``: nodes without children from here down;
    * ``saved_tokens``: words of last turns from here down, each as often as a conversation repeats it.

    Without conversations there are no nodes. A partition's nodes are held until their parent is complete, so memory
    is bounded by the partition.
    """
    ship_package(paths.sparkSession)
    paths = paths.withColumn("shard", F.shiftright("at", PARTITION_BITS))
    conv_type = paths.schema["conv_id"].dataType.simpleString()
    names = ["node_id", "whole", "conv_id", "depth", *COUNTS, "parent_id", "parent_conv_id"]

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        held: list[tuple] = []
        for done in _shard_nodes(rows):
            held += done
            if len(held) >= BATCH_NODES:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in held], schema)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in held], schema)

    conv_arrow = pa.string() if conv_type == "string" else pa.int32() if conv_type == "int" else pa.int64()
    schema = pa.schema([("node_id", pa.string()), ("whole", pa.bool_()), ("conv_id", conv_arrow), ("depth", pa.int64()),
                        *((c, pa.int64()) for c in COUNTS), ("parent_id", pa.string()), ("parent_conv_id", conv_arrow)])
    # One row of two depths for each partition stands for the paths that split them.
    split = paths.join(F.broadcast(_splitters(paths)), "shard").select("conv_id", "path", "words", "before", "after")
    parts = kept(split.mapInArrow(nodes, f"node_id string, whole boolean, conv_id {conv_type}, depth long, {', '.join(f'{c} long' for c in COUNTS)}, "
                                         f"parent_id string, parent_conv_id {conv_type}"))
    skeleton = kept(parts.where("not whole").groupBy("node_id", "depth", "parent_id").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in COUNTS)))
    every = parts.where("whole").drop("whole").unionByName(skeleton, allowMissingColumns=True)
    parents = skeleton.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("_parent"))
    return every.join(parents, "parent_id", "left").select(
        "node_id", "conv_id", "depth", F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id"), *COUNTS)


def path_ends(paths: DataFrame) -> DataFrame:
    """The node at which each conversation ends: ``node_id``, ``conv_id``, ``at``, which rises with ``conv_id`` in a node, and ``piece``."""
    return paths.select(F.sha2(F.array_join("path", ""), 256).alias("node_id"), "conv_id", "at", piece().alias("piece"))
