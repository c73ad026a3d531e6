"""Repair of conversations whose turns were lost, repeated, emptied, cut short or given a wrong role.

A sound conversation is empty, or an optional system turn and then pairs of a user's and an assistant's turn. Turns are kept,
renamed to another role, deleted or inserted at a cost. Of the cheapest edits those are taken whose audit, the string of their initials,
comes first.

Conversations are cut into stretches of neighbouring turns. For each stretch a dynamic program finds the lowest cost of
getting from any state to any other, where the state says whose turn came last. The optimal edits link its nodes (turn, state,
goal) into paths. Doubling the links ranks the nodes by their next 1, 2, 4, ... edits, until the ranks tell whole audits apart;
each audit is then read once along the doubled links. The stretches of a conversation are joined through the states where they meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.ordering import in_order, piece
from keyflow.session import ship_package

# States: nothing yet, after a system turn, after a user's turn, after an assistant's. A conversation may end in the first and the last.
SYSTEM, USER, ASSISTANT = 1, 2, 3
STATES, ENDS = 4, (0, ASSISTANT)
#: Whose turn an inserted or renamed one must be, by state.
WANTED = np.array([USER, USER, ASSISTANT, USER])
#: Whether a turn of each role (0 for any other) may be kept in each state.
FITS = np.zeros((4, STATES), bool)
FITS[SYSTEM, 0] = FITS[USER, 0] = FITS[USER, SYSTEM] = FITS[USER, ASSISTANT] = FITS[ASSISTANT, USER] = True

INSERT_COST, RENAME_COST, DELETE_COST, CUT_COST = 2, 2, 3, 1
NEVER = 10 ** 12

# Edits in the order of their initials; those with one initial differ in the role of the turn that they leave:
# D delete; I, J insert a user's or assistant's turn; K, L, M keep a system, user's or assistant's; R, S rename to user or assistant.
EDITS = np.frombuffer(b"\0DIJKLMRS", np.uint8)
DELETED, INSERTED, KEPT, RENAMED = 1, 0, 3, 5
#: Layers of nodes that are worked on at once, each stretch counted as long as the longest of them.
BLOCK_LAYERS = 1 << 16

# A turn's code is its role, with marks if it must be deleted or was cut short.
MUST_GO, CUT = 4, 8
SPACES = " \t\n\x0b\f\r"


def edit_costs(codes: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The lowest cost from each node to each state at the end of its stretch, as [layer, state, goal].

    A stretch of n turns has n + 1 layers from ``first`` on; ``codes`` holds a turn's code at its layer.
    """
    costs = np.full((len(codes), STATES, STATES), NEVER)
    at_end = np.full((1, STATES, STATES), NEVER)
    at_end[0, range(STATES), range(STATES)] = 0
    for step in range(size.max() + 1):
        layer = (first + size - step)[size >= step]
        best = np.repeat(at_end, len(layer), axis=0)
        if step:
            ahead, role, gone = costs[layer + 1], codes[layer] & 3, (codes[layer] & MUST_GO) > 0
            keep = np.where(FITS[role][..., None], ahead[np.arange(len(layer)), role][:, None], NEVER)
            stay = np.minimum(keep, ahead[:, WANTED] + RENAME_COST) + np.where(codes[layer] & CUT, CUT_COST, 0)[:, None, None]
            best = np.minimum(np.where(gone[:, None, None], NEVER, stay), ahead + DELETE_COST)
        once = np.minimum(best, best[:, WANTED] + INSERT_COST)
        costs[layer] = np.minimum(once, once[:, WANTED] + INSERT_COST)
    return costs


def optimal_links(codes: np.ndarray, ends: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node's first edit on its least optimal path, and the node that the edit leads to (itself where the path ends).

    The edits that leave a node have different initials, so the first initial decides between them.
    """
    layer, state, goal = np.indices(costs.shape)
    here, last = np.where(costs < NEVER, costs, -1), ends[:, None, None]
    ahead, role = costs[np.minimum(layer + 1, len(codes) - 1), :, goal], codes[:, None, None] & 3
    extra = np.where(codes & CUT, CUT_COST, 0)[:, None, None]
    stays = ~last & ((codes & MUST_GO) == 0)[:, None, None]
    wanted = WANTED[state]

    def towards(target: np.ndarray) -> np.ndarray:
        return np.take_along_axis(ahead, target[..., None], axis=-1)[..., 0]

    options = [(last & (state == goal), 0, state, 0),
               (~last & (towards(state) + DELETE_COST == here), DELETED, state, 1),
               (np.take_along_axis(costs, wanted, axis=1) + INSERT_COST == here, INSERTED + wanted, wanted, 0),
               (stays & FITS[role, state] & (towards(np.broadcast_to(role, costs.shape)) + extra == here), KEPT + role, role, 1),
               (stays & (towards(wanted) + RENAME_COST + extra == here), RENAMED + wanted, wanted, 1)]
    which = [option[0] for option in options]
    edit = np.select(which, [np.broadcast_to(option[1], costs.shape) for option in options], 0)
    link = np.select(which, [((layer + onward) * STATES + target) * STATES + goal for _, _, target, onward in options],
                     (layer * STATES + state) * STATES + goal)
    return edit.ravel(), link.ravel()


def least_audits(edit: np.ndarray, link: np.ndarray, starts: np.ndarray) -> list[str]:
    """The edits along the links from each start, as a string."""
    links, rank = [link], edit
    while edit[links[-1]].any():
        # A rank for twice as many edits, from the ranks of both halves.
        rank = np.unique(rank * (rank.max() + 1) + rank[links[-1]], return_inverse=True)[1]
        links.append(links[-1][links[-1]])
    _, chosen, same = np.unique(rank[starts], return_index=True, return_inverse=True)
    path = starts[chosen][:, None]
    for doubled in reversed(links[:-1]):
        path = np.stack([path, doubled[path]], axis=-1).reshape(len(chosen), -1)
    texts = [row.tobytes().rstrip(b"\0").decode() for row in EDITS[edit[path]]]
    return [texts[i] for i in same]


def stretch_edits(codes: list[np.ndarray]) -> tuple[np.ndarray, list[str]]:
    """For stretches of turn codes, the cost and edits from each state to each other, 16 a stretch."""
    size = np.array([len(c) for c in codes])
    first = np.cumsum(size + 1) - size - 1
    flat, ends = np.zeros(first[-1] + size[-1] + 1, int), np.zeros(first[-1] + size[-1] + 1, bool)
    ends[first + size] = True
    flat[~ends] = np.concatenate(codes)
    costs = edit_costs(flat, first, size)
    pairs = STATES * STATES
    starts = (first[:, None] * pairs + np.arange(pairs)).ravel()
    return costs[first].reshape(-1, pairs), least_audits(*optimal_links(flat, ends, costs), starts)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = np.diff(batch.column(2).offsets.to_numpy())
        order, done = np.argsort(size, kind="stable"), 0
        while done < len(order):
            # Stretches of similar length share a block.
            until = done + 1
            while until < len(order) and (until + 1 - done) * (size[order[until]] + 1) <= BLOCK_LAYERS:
                until += 1
            rows = batch.take(pa.array(order[done:until]))
            codes = [c.values.to_numpy() for c in rows.column(2)]
            costs, edits = stretch_edits(codes)
            pairs = [STATES * c[:-1] + c[1:] for c in (c & 3 for c in codes)]
            sound = [STATES * SYSTEM + USER, STATES * USER + ASSISTANT, STATES * ASSISTANT + USER]
            every = STATES * STATES
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(list(costs)), pa.array([edits[i:i + every] for i in range(0, len(edits), every)]),
                 pa.array([int((~np.isin(p, sound)).sum()) for p in pairs], pa.int64()), pa.array([int(c[0] & 3) for c in codes], pa.int32()),
                 pa.array([int(c[-1] & 3) for c in codes], pa.int32())],
                names=["conv_id", "start", "costs", "edits", "illegal", "first", "last"])
            done = until


def _join_stretches(stretches: list[dict]) -> dict:
    """The cheapest edits of a conversation whose stretches are given in order."""
    paths, illegal, last = {0: (0, "", [])}, 0, None
    for s in stretches:
        sound = last is None or (last, s["first"]) in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))
        illegal, last = illegal + s["illegal"] + (not sound), s["last"]
        steps = {goal: [(cost + s["costs"][STATES * state + goal], edits + s["edits"][STATES * state + goal], state)
                        for state, (cost, edits, _) in paths.items()] for goal in range(STATES)}
        least = {goal: min(options) for goal, options in steps.items()}
        paths = {goal: (cost, edits, [*paths[state][2], s["edits"][STATES * state + goal]])
                 for goal, (cost, edits, state) in least.items() if cost < NEVER}
    cost, _, parts = min(paths[end] for end in ENDS if end in paths)
    return {"cost": cost, "illegal": illegal, "parts": [{"start": s["start"], "edits": part} for s, part in zip(stretches, parts)]}


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = pa.list_(pa.struct([("start", pa.int64()), ("edits", pa.string())]))
    for batch in batches:
        joined = [_join_stretches(s) for s in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([j["cost"] for j in joined], pa.int64()), pa.array([j["illegal"] for j in joined], pa.int64()),
             pa.array([j["parts"] for j in joined], part)], names=["conv_id", "cost", "illegal", "parts"])


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """The turns (``conv_id``, ``turn``, ``role``, ``text``) in order, written once, with their place ``at`` in it.

    Turns without a number come first; equal numbers are ordered by role and a digest of the text. A null role or
    text reads as one space. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = conversations.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))
    return in_order(rows, "conv_id", "turn", "role", "digest")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``ordered_turns``, and the cheapest edits that mend it. One row per ``conv_id``:

    * ``gaps``: turn numbers missing between the lowest and the highest;
    * ``blank``, ``duplicate``, ``truncated``: turns without text, turns that repeat an earlier one's role and text, and turns that do not end in
      one of ``.!?``; each turn counts for the first that applies;
    * ``illegal``: neighbouring turns whose roles cannot follow one another (roles are told apart by their initials);
    * ``cost`` and ``audit``: cost and initials of the edits: Keep 0, Rerole 2, Delete 3, Insert 2, and 1 more for a truncated turn that
      stays; blank and duplicate turns must go;
    * ``parts``: the edits by stretch, for ``repaired_turns``.
    """
    ship_package(turns.sparkSession)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    firsts = turns.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("first_at"))
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    marked = turns.select("conv_id", "turn", "at", "role", "digest", role.alias("code"), end.alias("end")).join(firsts, ["conv_id", "role", "digest"])
    fault = F.when(F.col("end") == "", "blank").when(F.col("at") > F.col("first_at"), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    marked = marked.select("conv_id", "turn", "at", "code", F.coalesce(fault, F.lit("")).alias("fault"))
    mark = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", CUT).otherwise(0)
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")))

    kind = turns.schema["conv_id"].dataType.simpleString()
    codes = F.array_sort(F.collect_list(F.struct("at", (F.col("code") + mark).alias("code"))))
    stretches = marked.groupBy("conv_id", piece().alias("piece")).agg(codes.alias("codes"))
    edited = stretches.select("conv_id", F.col("codes")[0]["at"].alias("start"), "codes.code").mapInArrow(
        _stretches, f"conv_id {kind}, start long, costs array<long>, edits array<string>, illegal long, first int, last int")
    whole = edited.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "costs", "edits", "illegal", "first", "last"))).alias("stretches"))
    repaired = whole.mapInArrow(_conversations, f"conv_id {kind}, cost long, illegal long, parts array<struct<start:long,edits:string>>")
    audit = F.translate(F.array_join("parts.edits", ""), "JLMS", "IKKR")
    return counts.join(repaired, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", audit.alias("audit"), "parts")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that remain: ``conv_id``, ``role`` and ``text``, in the order of ``at`` and ``step``. Inserted turns have an empty text.

    ``piece`` is the stretch that a turn lies in; ``alone`` tells that it holds the whole conversation.
    """
    parts = repairs.select("conv_id", (F.size("parts") == 1).alias("alone"), F.explode("parts").alias("part"))
    # The edits of one turn: those inserted before it and its own, and after the last one those inserted at the end.
    edits = F.regexp_extract_all("part.edits", F.lit("[IJ]*[DKLMRS](?:[IJ]+$)?"), F.lit(0))
    stretches = parts.select("conv_id", "alone", F.col("part.start").alias("start"), piece("part.start").alias("piece"), edits.alias("edits"))
    joined = turns.withColumn("piece", piece()).join(stretches, ["conv_id", "piece"])
    own = F.get("edits", (F.col("at") - F.col("start")).cast("int"))
    steps = joined.select("conv_id", "piece", "alone", "at", "role", "text", F.posexplode(F.split(own, "")).alias("step", "edit"))
    role = F.when(F.col("edit").isin("I", "R"), "user").when(F.col("edit").isin("J", "S"), "assistant").otherwise(F.col("role"))
    text = F.when(F.col("edit").isin("I", "J"), "").otherwise(F.col("text"))
    return steps.where("edit not in ('D', '')").select("conv_id", "piece", "alone", "at", "step", role.alias("role"), text.alias("text"))
