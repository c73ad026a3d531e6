"""Finding personal data: exact formats, and more spans that boosted trees pick from wide candidates.

Spans of the four base kinds (e-mail addresses, IP addresses, card and phone numbers) follow fixed formats.
Generators with high recall propose further, overlapping candidates: addresses written around an ``@`` or
``(at)``, and digit groups with any separators. Boosted trees score a candidate by its format and its context.
They learn from weak rules, which know the base spans and some ways around them: ``name (at) host``, a number
without a country code after a word for telephones, or a mistyped one after a word for cards. A threshold for
each generator, calibrated on all candidates, selects what to add.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.spans import digits, find_spans, labelled, written
from keyflow.llm.storage import kept

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LOCAL = "[A-Za-z0-9._%+-]"
#: A kind's matches begin at the start of a run, or where the last match ended within one.
EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BASE_KINDS = ("email", "ip", "card", "phone")

#: High-recall generators of candidates.
GENERATORS = {
    "address": r"[^\s@<>()\[\]]{1,64}\s?(?:@|\(at\)|\[at\])\s?[^\s@<>()\[\]]{1,255}",
    "number": r"[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,30}",
}
CONTEXT_CHARS = 24
CONTEXT = {"says_phone": "phone|tel|call|mobile|fax", "says_card": "card|visa|pay", "says_mail": "mail|contact|write",
           "says_code": "token|secret|key|hash|id|="}
#: Candidates that the trees learn from, half of them personal data by the weak rules; more are sampled down.
TRAINING_ROWS = 20_000
#: Of the candidates above a threshold, at least this share is personal data by the weak rules.
PRECISION = 0.9
TREES, DEPTH = 10, 3
FEATURES = ("length", "digits", "spaces", "dots", "dashes", "parens", "letters", "own_word", *CONTEXT)


def _plain(match: Column) -> Column:
    return F.translate(match, " -", "")


def base_spans(text: Column) -> dict[str, Column]:
    """The spans of each base kind in a text that is not null."""
    has_digit = text.rlike("[0-9]")
    return {
        "email": find_spans(text, EMAIL, F.contains(text, F.lit("@"))),
        "ip": find_spans(text, IP, has_digit, lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": find_spans(text, CARD, has_digit, lambda m: F.length(_plain(m)).between(14, 19) & F.call_function("luhn_check", _plain(m))),
        "phone": find_spans(text, PHONE, F.contains(text, F.lit("+")), lambda m: digits(m).between(10, 15)),
    }


def _count(match: Column, characters: str) -> Column:
    return F.length(match) - F.length(F.translate(match, characters, ""))


def _weakly(generator: str, match: Column, before: Column) -> Column:
    """Whether a candidate is personal data by a rule of thumb."""
    if generator == "address":
        return F.regexp_replace(match, r"\s?[(\[]at[)\]]\s?", "@").rlike(rf"{_LOCAL}@[A-Za-z0-9-]+\.[A-Za-z0-9-]+")
    return ((before.rlike(rf"\b(?:{CONTEXT['says_phone']})") & digits(match).between(7, 15))
            | (before.rlike(rf"\b(?:{CONTEXT['says_card']})") & digits(match).between(13, 19)))


def candidates(text: Column, generator: str) -> Column:
    """A generator's candidates in a text, with the features that the trees use."""
    triggers = {"address": F.contains(text, F.lit("@")) | text.rlike(r"[(\[]at[)\]]"), "number": text.rlike("[0-9]")}

    def described(span: Column) -> Column:
        match = span["match"]
        before = F.lower(F.substring(text, F.greatest(F.lit(1), span["start"] + 1 - CONTEXT_CHARS), F.least(span["start"], F.lit(CONTEXT_CHARS))))
        after = F.substring(text, span["end"] + 1, F.lit(1))
        features = {"length": F.length(match), "digits": digits(match), "spaces": _count(match, " "), "dots": _count(match, "."),
                    "dashes": _count(match, "-"), "parens": _count(match, "()[]"), "letters": F.length(F.regexp_replace(match, "[^A-Za-z]", "")),
                    "own_word": (~before.rlike(r"\w$") & ~after.rlike(r"\w")).cast("int"),
                    **{name: before.rlike(words).cast("int") for name, words in CONTEXT.items()}}
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), _weakly(generator, match, before).alias("weak"), *(features[f].cast("double").alias(f) for f in FEATURES))

    return F.transform(find_spans(text, GENERATORS[generator], triggers[generator]), described)


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))


def _tree(node, features: Column) -> Column:
    """A fitted regression tree as a conditional expression."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return (F.when(features[FEATURES[split.featureIndex()]] <= float(split.threshold()), _tree(node.leftChild(), features))
            .otherwise(_tree(node.rightChild(), features)))


class Selector:
    """Boosted trees and a score threshold for each generator; without both classes it selects nothing."""

    def __init__(self, rows: DataFrame):
        self.trees, self.weights, self.thresholds = [], [], {}
        halves = [rows.where(F.col("label") == label).orderBy(F.xxhash64(*FEATURES, "start"), "start").limit(TRAINING_ROWS // 2) for label in (0, 1)]
        sample = kept(halves[0].union(halves[1]))
        if sample.agg(F.countDistinct("label")).first()[0] < 2:
            return
        model = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=5, cacheNodeIds=False).fit(
            VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample).select("features", "label"))
        self.trees, self.weights = [tree._call_java("rootNode") for tree in model.trees], list(model.treeWeights)
        # Rounded scores are few, whatever the number of candidates.
        scores = (rows.select("generator", F.round(self.score(F.struct(*FEATURES)), 2).alias("score"), "label")
                  .groupBy("generator", "score").agg(F.count("*").alias("rows"), F.sum("label").alias("hits")).collect())
        for generator in GENERATORS:
            above = hits = 0
            for row in sorted((r for r in scores if r.generator == generator), key=lambda r: -r.score):
                above, hits = above + row.rows, hits + row.hits
                if hits >= PRECISION * above:
                    self.thresholds[generator] = row.score - 0.005

    def score(self, features: Column) -> Column:
        total = F.lit(0.0)
        for weight, tree in zip(self.weights, self.trees, strict=True):
            total = total + F.lit(float(weight)) * _tree(tree, features)
        return total

    def select(self, spans: Column, generator: str, base: Column) -> Column:
        """The candidates to add: scored above the threshold and clear of base spans."""
        if generator not in self.thresholds:
            return F.filter(spans, lambda s: F.lit(False))
        return F.filter(spans, lambda s: ~_overlaps(s, base) & (self.score(s) >= self.thresholds[generator]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data in every whole text.

    Returns ``id_col``, counts and a digest of the base spans (``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_sha256``), ``n_spans`` and ``spans``, base and added ones as ``kind:start:end``; added spans are named after their
    generator. One row per input row, whatever its id. Null and empty texts hold none. An empty table gives an
    empty result, and a table whose candidates are all alike gets no added spans.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = kept(texts.select("id", *(spans.alias(kind) for kind, spans in base_spans(F.col("text")).items()),
                              *(candidates(F.col("text"), generator).alias(generator) for generator in GENERATORS)))
    base = F.concat(*BASE_KINDS)
    proposed = None
    for generator in GENERATORS:
        part = (found.select(base.alias("base"), F.explode(generator).alias("span"))
                .select(F.lit(generator).alias("generator"), "span.*", (F.col("span.weak") | _overlaps(F.col("span"), F.col("base"))).cast("int").alias("label")))
        proposed = part if proposed is None else proposed.union(part)
    selector = Selector(proposed)
    kinds = {kind: F.col(kind) for kind in BASE_KINDS}
    added = {generator: selector.select(F.col(generator), generator, base) for generator in GENERATORS}
    return found.select(F.col("id").alias(id_col), *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
                        F.sha2(written(labelled(kinds)), 256).alias("base_sha256"), written(labelled(kinds | added)).alias("spans"),
                        F.size(F.concat(*(F.transform(own, lambda s: s["start"]) for own in (kinds | added).values()))).cast("long").alias("n_spans"))
