"""Exact Jaccard similarity join of documents on word shingles, reported as groups of linked documents.

The join is size-aware. All sets follow one global shingle order, frequent shingles last, so two sets
that are similar enough must share shingles near the front of both. Small sets enumerate the two-element
subsets of their front part and meet on equal subsets; large sets put the front shingles themselves into
inverted lists, which are then scanned. The boundary between the two is where their estimated cost is least.

Groups of near copies are linked without forming all their pairs: each list first links its members to one
head, and only members that are still in different groups are then compared with one another, and only
where their positions in the order leave room for enough common shingles. Any global order gives the same
result; the frequency table merely keeps the lists short, so its size may be bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.graph import components
from keyflow.llm.shingles import mix, shingle_sets
from keyflow.llm.storage import Interim, kept
from keyflow.session import ship_package

#: Shingles whose frequency is broadcast, 16 bytes each; the rest count as rare.
FREQUENT_SHINGLES = 1 << 18
#: Sets up to this size may be joined by subsets; beyond it the subsets always outnumber the list entries.
LARGEST_SMALL_SET = 64
#: Shingles counted together before their counts leave a task.
BLOCK_SHINGLES = 1 << 20
#: Bytes of text whose shingle sets are held at once; a longer text is held alone.
PART_BYTES = 1 << 22
#: Bytes that are kept of a shingle where whole sets are compared.
SHINGLE_BYTES = 6


def _front(n: int, percent: int) -> int:
    """How many leading shingles of an n-set hold one of those shared with any linked set."""
    return n - -(-percent * n // 100) + 1


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches (id, text, ...) in parts of about PART_BYTES of text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(ends // PART_BYTES)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)
    # Workers outlive their tasks; what one has freed goes back to the machine.
    pa.default_memory_pool().release_unused()


def _profile(width: int):
    """Per document its set's size and 128-bit identity; per block of documents the repeated shingles."""
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("h1", pa.int64()), ("h2", pa.int64()),
                        ("repeats", pa.int64()), ("shingles", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])

    def block_row(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        return values[counts > 1], counts[counts > 1]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            ids, out, block, seen = batch.column(0).to_pylist(), [], [], set()
            texts = batch.column(1).to_pylist()

            def flush():
                if not block:
                    return
                values, counts = block_row([s for _, s in block])
                for at, s in block:
                    if len(s) <= LARGEST_SMALL_SET:
                        out[at]["repeats"] = int(np.isin(s, values, assume_unique=True).sum())
                if len(values):
                    out.append({"shingles": values.view(np.int64), "counts": counts})
                block.clear()

            held = 0
            for doc, s in zip(ids, shingle_sets(texts, width), strict=True):
                h1, h2 = (int(x.sum(dtype=np.uint64).view(np.int64)) for x in (s, mix(s ^ np.uint64(width))))
                out.append({"id": doc, "n": len(s), "h1": h1, "h2": h2})
                if len(s) and (h1, h2) not in seen:
                    seen.add((h1, h2))
                    block.append((len(out) - 1, s))
                    held += len(s)
                    if held > BLOCK_SHINGLES:
                        flush()
                        held = 0
            flush()
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return rows, "id long, n long, h1 long, h2 long, repeats long, shingles array<long>, counts array<long>"


def _frequent(profile: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in ascending order, with their counts; at most FREQUENT_SHINGLES."""
    counts = kept(profile.where("shingles is not null")
                  .select(F.explode(F.arrays_zip("shingles", "counts")).alias("x"))
                  .groupBy(F.col("x.shingles").alias("shingle")).agg(F.sum("x.counts").alias("n")).where("n > 2"))
    # Counts on a logarithmic scale make a histogram of a few dozen rows.
    level = F.floor(F.log2("n") * 4)
    room, least = FREQUENT_SHINGLES, None
    for at, n in sorted(counts.groupBy(level.alias("at")).count().collect(), reverse=True):
        if n > room:
            break
        room, least = room - n, at
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    table = counts.where(level >= least).toPandas()
    shingles, n = table["shingle"].to_numpy(np.int64).view(np.uint64), table["n"].to_numpy(np.int64)
    order = np.argsort(shingles)
    return shingles[order], n[order]


def _boundary(profile: DataFrame, percent: int) -> int:
    """The set size up to which joining by subsets costs less than scanning lists.

    A set's cost is the rows it emits plus those it is likely to meet: a shingle that others share
    meets at least one of them, and a pair of shingles does so only if both are shared.
    """
    sizes = (profile.where(f"n between 1 and {LARGEST_SMALL_SET} and repeats is not null").groupBy("n")
             .agg(F.count("*").alias("sets"), F.sum("repeats").alias("repeats")).collect())
    gain = {}
    for n, sets, repeats in sizes:
        front, shared = _front(n, percent), repeats / (n * sets)
        lists = front * (1 + 8 * shared)
        subsets = front * (front + 1) // 2 * (1 + 8 * shared * shared)
        gain[n] = sets * (lists - subsets)
    total, best, boundary = 0.0, 0.0, 0
    for n in sorted(gain):
        total += gain[n]
        if total >= best:
            best, boundary = total, n
    return boundary


def _postings(width: int, percent: int, small: int, frequent):
    """Per document the keys it meets others on: leading shingles in order, and subsets with their room.

    The room is the most shingles that can be common where two sets first meet on a key.
    """
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("keys", pa.list_(pa.int64())),
                        ("subsets", pa.list_(pa.int64())), ("rooms", pa.list_(pa.int64()))])

    def ordered(s: np.ndarray, front: int) -> np.ndarray:
        known, counts = frequent.value
        if len(known):
            at = np.minimum(np.searchsorted(known, s), len(known) - 1)
            often = known[at] == s
            rare = s[~often]
            if len(rare) < front:
                heavy = np.flatnonzero(often)
                rare = np.concatenate([rare, s[heavy[np.argsort(counts[at[heavy]], kind="stable")]]])
            s = rare
        return s[:front]

    def keys(s: np.ndarray) -> dict:
        n, found = len(s), {}
        front = _front(n, percent)
        head = ordered(s, front + 1)
        if n <= small:
            first, second = np.array(list(combinations(range(len(head)), 2)), dtype=np.int64).reshape(-1, 2).T
            low, high = np.minimum(head[first], head[second]), np.maximum(head[first], head[second])
            found |= {"subsets": mix(low * np.uint64(3) + mix(high)).view(np.int64), "rooms": n - second + 1}
        if 100 * n > percent * small:
            found["keys"] = head[:front].view(np.int64)
        return found

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            out, equal = [], {}
            for doc, s in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1).to_pylist(), width), strict=True):
                # Where an added shingle already breaks the limit, only equal sets are linked.
                if doc is not None and 100 * len(s) >= percent * (len(s) + 1):
                    # Of equal sets the smallest id stands for all.
                    first = equal.setdefault((len(s), int(s.sum(dtype=np.uint64)), int(mix(s).sum(dtype=np.uint64))), len(out))
                    if first < len(out):
                        out[first]["id"] = min(doc, out[first]["id"])
                    else:
                        out.append({"id": doc, "n": len(s)} | keys(s))
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return rows, "id long, n long, keys array<long>, subsets array<long>, rooms array<long>"


def _sets(width: int, wanted):
    """The whole sets of documents that the filter of wanted ids lets through, each shingle by its first bytes."""
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            slots = batch.column(2).to_numpy(zero_copy_only=False)
            hit = np.flatnonzero(wanted.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1)
            part = batch.take(pa.array(hit))
            sets = shingle_sets(part.column(1).to_pylist(), width)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([s.view(np.uint8).reshape(-1, 8)[:, :SHINGLE_BYTES].tobytes() for s in sets], pa.binary())], schema=schema)

    return rows, "id long, shingles binary"


FILTER_BITS = 1 << 25


def _slot(column: str):
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def _wanted(ids: DataFrame) -> np.ndarray:
    """A filter of fixed size (4 MB) over the ids: every id passes, and few others do."""
    out = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    slot = _slot("id") + 1
    rows = (ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toLocalIterator())
    for bucket, bits in rows:
        out[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(bits, dtype=np.uint8)
    return out


def _linked(texts: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    sc = texts.sparkSession.sparkContext
    wanted = sc.broadcast(_wanted(pairs.select(F.explode(F.array("a", "b")).alias("id"))))
    rows, schema = _sets(width, wanted)
    sets = texts.where("id is not null").select("id", "text", _slot("id").alias("slot")).mapInArrow(rows, schema)

    def whole(part: pa.Scalar) -> np.ndarray:
        found = np.zeros((len(part.as_buffer()) // SHINGLE_BYTES, 8), np.uint8)
        found[:, :SHINGLE_BYTES] = np.frombuffer(part.as_buffer(), np.uint8).reshape(-1, SHINGLE_BYTES)
        return found.view(np.uint64).ravel()

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = whole(x), whole(y)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    first = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
    both = first.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    return both.select("a", "b", "x", "y").mapInArrow(similar, "a long, b long")


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                   percent: int = 80) -> DataFrame:
    """Each document with its shingle count and the smallest id it is linked with, directly or not.

    Documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100. Returns ``id_col``, ``n_shingles`` and ``component_id``, one row per input row.

    Null and empty texts have no shingles and are linked with nothing. Rows that repeat an id count as one
    document. A null id takes the component of an equal document and is null otherwise. Other columns of
    ``docs`` are not read. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows, schema = _profile(width)
    profile = kept(texts.mapInArrow(rows, schema))
    sets = profile.where("n is not null").select("id", "n", "h1", "h2")
    classes = sets.where("n > 0").groupBy("h1", "h2").agg(F.min("id").alias("head"))

    small = _boundary(profile, percent)
    frequent = spark.sparkContext.broadcast(_frequent(profile))
    rows, schema = _postings(width, percent, small, frequent)
    interim = Interim(spark, "similar")
    fronts = interim.written(texts.mapInArrow(rows, schema).join(classes.select(F.col("head").alias("id")).distinct(), "id", "left_semi"))
    entries = (fronts.select("id", "n", F.posexplode("keys").alias("at", "key")).select("id", "n", "key", (F.col("n") - F.col("at")).alias("room"))
               .union(fronts.select("id", "n", F.explode(F.arrays_zip("subsets", "rooms")).alias("x")).select("id", "n", "x.subsets", "x.rooms")))
    # Most keys have one entry. Counting keys alone first keeps the entries of the others out of all that follows.
    met = entries.groupBy("key").count().where("count > 1").select("key")
    lists = interim.written(entries.join(met, "key"))
    heads = lists.groupBy("key").agg(F.min(F.struct(-F.col("room"), "id", "n", "room")).alias("head"))
    lists = lists.join(heads, "key")

    def fits(n1: str, room1: str, n2: str, room2: str):
        """Whether as many common shingles as both positions leave room for would link the two."""
        most = F.least(room1, room2)
        return 100 * most >= percent * (F.col(n1) + F.col(n2) - most)

    starts = lists.where(F.col("id") != F.col("head.id")).where(fits("n", "room", "head.n", "head.room"))
    starts = kept(starts.select(F.least("id", "head.id").alias("a"), F.greatest("id", "head.id").alias("b")).distinct())
    links = kept(_linked(texts, starts, width, percent))
    groups = components(links)

    grouped = (lists.select("key", "id", "n", "room").join(groups.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("group", F.coalesce("component", "id")).drop("component"))
    mixed = (grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("key"))
    grouped = interim.written(grouped.join(mixed, "key", "left_semi"))
    other = grouped.select("key", *(F.col(c).alias(f"{c}2") for c in ("id", "n", "room", "group")))
    rest = grouped.join(other, "key").where((F.col("id") < F.col("id2")) & (F.col("group") != F.col("group2"))
                                            & fits("n", "room", "n2", "room2"))
    rest = kept(rest.select(F.col("id").alias("a"), F.col("id2").alias("b")).distinct().join(starts, ["a", "b"], "left_anti"))
    groups = components(links.union(_linked(texts, rest, width, percent)))
    interim.remove()

    found = classes.join(groups, F.col("head") == F.col("node"), "left") \
        .select("h1", "h2", F.coalesce("component", "head").alias("component_id"))
    return sets.join(found, ["h1", "h2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
