"""Mixing sources to target weights by Sainte-Lague apportionment of equal blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.storage import kept

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a multiple of all words.
EPOCHS = 1.5
#: Times that a document may be repeated.
MOST_REPEATS = 2
BLOCK_WORDS = 8
SHARDS = 16
#: Documents whose places in the seeded order are worked out together.
BUCKET_ROWS = 2_000


def word_count(text: str) -> Column:
    """Maximal runs of characters outside the ASCII white space set; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: float = EPOCHS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words that the mix wants of each source, from one row (``source``, ``source_size``) per source.

    Sources share ``epochs`` times all words by weight. None gets more than ``most_repeats`` times its own
    words; the excess is shared again by weight. Sources in order of how soon they reach that limit show
    in one pass which of them do.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    most = F.col("source_size") * most_repeats
    table = sizes.withColumn("weight", weight.cast("double")).withColumn("most", most.cast("double"))
    everyone, before = Window.partitionBy(), Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) * F.lit(float(epochs)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    others = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    table = table.withColumn("left", left).withColumn("others", others)
    full = F.col("most") * F.col("others") <= F.col("left") * F.col("weight")
    # Of the sources below their limit, the first in that order has the most words and weight left to share.
    below = [F.max(F.when(~full, F.col(c))).over(everyone) for c in ("left", "others")]
    return table.select("source", "source_size",
                        F.when(full, F.col("most")).otherwise(below[0] / below[1] * F.col("weight")).alias("target"))


def shard_quotas(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """How many blocks each source has in the first 1, 2, ... shards of the mix (``ends``), from ``source`` and ``target``.

    Every block goes to the source with the highest quotient target / (2 x blocks it has + 1), until the mix is
    full. Shards take equal runs of this ranking, so a shard's quota of a source is the difference of two ends.

    Only the end of a ranking is ranked. A mix smaller by one block a source, rounded, gives blocks that each source has in
    any case; the rest is at most one and a half blocks a source, and is found among the next quotients.
    """
    everyone = Window.partitionBy()
    seats = F.floor(F.floor(F.col("total") / block_words + 0.5) * F.col("shard") / shards)
    share = F.col("target") / F.col("total")
    ranked = (targets.where("target > 0").select("source", "target", F.sum("target").over(everyone).alias("total"), F.count("*").over(everyone).alias("sources"))
              .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards)))).withColumn("seats", seats)
              .withColumn("sure", F.floor(share * F.greatest(F.lit(0), F.col("seats") - F.col("sources")) + 0.5))
              .withColumn("open", F.col("seats") - F.sum("sure").over(Window.partitionBy("shard")))
              .withColumn("more", F.explode(F.sequence(F.lit(0), F.ceil(share * F.col("sources") * 1.5).cast("int") + 1))))
    order = Window.partitionBy("shard").orderBy(F.desc(F.col("target") / (2 * (F.col("sure") + F.col("more")) + 1)), F.asc_nulls_last("source"), "more")
    won = F.sum((F.col("place") <= F.col("open")).cast("long"))
    blocks = ranked.withColumn("place", F.row_number().over(order)).groupBy("source", "shard").agg((F.first("sure") + won).alias("blocks"))
    return blocks.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("shard", "blocks")))["blocks"].alias("ends"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 11, block_words: int = BLOCK_WORDS, shards: int = SHARDS, most_repeats: int = MOST_REPEATS, **targets) -> DataFrame:
    """Each document with the words that the mix takes of it, repeats counted (``taken``).

    Every shard of the mix has a whole number of blocks of ``block_words`` words from each source (``shard_quotas``). These
    are cut one after another from a seeded order of the source's documents; a source wanted more than once starts over.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target``, ``taken`` and ``parts``, the words that each
    ``shard`` takes of the document, one row per input row. Null and empty texts have
    size 0 and give nothing. A null source is a source of its own, last in order. Rows that repeat an id
    are separate documents, next to each other in the order. An empty table gives an empty result.
    """
    sized = kept(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size")))
    spread = F.xxhash64("id", F.lit(seed))
    same = F.col("source").eqNullSafe(F.col("its"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    wanted = kept(source_targets(totals.select("source", "source_size"), most_repeats=most_repeats, **targets))
    quotas = wanted.join(shard_quotas(wanted, block_words, shards).withColumnRenamed("source", "its"), same, "left").drop("its")
    # A last block may be cut short, so that no source gives more words than its target.
    ends = F.transform("ends", lambda blocks: F.least(blocks * block_words, F.ceil("target")))
    plan = kept(totals.select(F.col("source").alias("its"), "rows").join(quotas.withColumn("ends", ends), same).drop("its"))

    # Equal parts of the hash range hold about equally many rows, so no bucket grows with its source.
    part = F.floor((F.shiftrightunsigned(spread, 11) / float(1 << 53)) * F.ceil(F.col("rows") / BUCKET_ROWS))
    rows = plan.select(F.col("source").alias("its"), "rows")
    placed = sized.join(rows, same).drop("its").withColumn("spread", spread).withColumn("part", part)
    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("its"), F.col("part").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("source", "part").orderBy(F.shiftrightunsigned("spread", 11), "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (placed.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(parts, same & (F.col("part") == F.col("at"))).drop("its").withColumn("start", F.col("ahead") + F.col("inside"))
              .join(plan.select(F.col("source").alias("its"), "source_size", "target", "ends"), same))

    def share(end: Column, shard: Column) -> Column:
        """The words of a document between a shard's first and last word of the source, over all passes."""
        begin, words = F.when(shard > 0, F.get("ends", shard - 1)).otherwise(0), F.lit(0).cast("long")
        for turn in range(most_repeats):
            first = F.col("start") + turn * F.col("source_size")
            words = words + F.greatest(F.lit(0), F.least(first + F.col("size"), end) - F.greatest(first, begin))
        return F.struct(shard.alias("shard"), words.alias("words"))

    shares = F.filter(F.transform("ends", share), lambda part: part["words"] > 0)
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda words, part: words + part["words"])
    return placed.withColumn("parts", F.coalesce(shares, F.array().cast("array<struct<shard:int,words:bigint>>"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"), "parts")
