"""Finding credentials with rules whose regular expressions are answered from a trigram index first.

Each rule's expression gives a Boolean query over trigrams that every match must contain. The index holds, for
each document, which of the trigrams that the rules ask for occur in it. It is split by document like the
table itself, so queries intersect postings without moving texts. Only documents that answer a rule's query
are scanned with its expression; a rule without mandatory trigrams scans every document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.spans import find_spans, labelled, written

#: Alternatives of a literal stretch that are followed together.
MOST_STRINGS = 16


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the pattern of its matches and, where needed, what else must hold of a match."""

    kind: str
    pattern: str
    keep: Callable[[Column], Column] | None = None


ASSIGNMENT = r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", ASSIGNMENT, lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 1)) >= 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Published formats of tokens and keys.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

Clause = frozenset[str]


def _strings(parts, clauses: list[Clause]) -> set[str] | None:
    """What a stretch of an expression can read as, or None if that is open; finished stretches go to ``clauses``."""
    now = {""}

    def finish() -> None:
        if all(len(s) >= 3 for s in now):
            clauses.append(frozenset(now))

    whole = True
    for kind, value in parts:
        name, found = str(kind), None
        if name == "LITERAL":
            found = {chr(value).lower()}
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            found = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            found = _strings(value[-1], clauses)
        elif name == "BRANCH":
            choices = [_strings(choice, []) for choice in value[1]]
            found = None if None in choices else set().union(*choices)
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            once = _strings(value[2], [])
            found = once and once | {""}
        elif name == "MAX_REPEAT" and value[0] == value[1] == 1:
            found = _strings(value[2], clauses)
        if found is not None and len(now) * len(found) <= MOST_STRINGS:
            now = {a + b for a in now for b in found}
        else:
            finish()
            now, whole = found or {""}, False
    if whole:
        return now
    finish()
    return None


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that all hold for a match: one of a clause's strings, in lower case, is in the text.

    A string stands for all of its trigrams. No clauses mean that the rule has no mandatory trigrams.
    """
    clauses: list[Clause] = []
    rest = _strings(regex.parse(pattern), clauses)
    if rest and all(len(s) >= 3 for s in rest):
        clauses.append(frozenset(rest))
    return clauses


def _trigrams(string: str) -> list[str]:
    """Trigrams that cover the string; fewer postings than with all of them, and as selective."""
    return sorted({string[min(i, len(string) - 3):][:3] for i in range(0, len(string), 3)})


def index_trigrams(text: Column, queries: list[list[Clause]]) -> Column:
    """The index entry of a lower-cased text: those trigrams it holds that the queries ask for."""
    asked = sorted({g for query in queries for clause in query for s in clause for g in _trigrams(s)})
    return F.array_compact(F.array(*(F.when(F.contains(text, F.lit(gram)), F.lit(gram)) for gram in asked)))


def answers(entry: Column, query: list[Clause]) -> Column:
    """Whether an index entry satisfies a query; always, if the query is empty."""
    def every(string: str) -> Column:
        grams = _trigrams(string)
        return F.size(F.array_intersect(entry, F.array(*map(F.lit, grams)))) == len(grams)

    clauses = [reduce(Column.__or__, map(every, sorted(clause))) for clause in query]
    return reduce(Column.__and__, clauses, F.lit(True))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets in every whole text.

    Returns ``id_col``, counts and a digest of the base rules' spans (``n_assign``, ``n_access``, ``n_hex``,
    ``base_sha256``), and ``spans``, those of all rules as ``kind:start:end``. One row per input row, whatever its id.
    Null and empty texts hold no secrets. An empty table gives an empty result.
    """
    rules = (*BASE_RULES, *MORE_RULES)
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("lower", F.lower("text")).withColumn("entry", index_trigrams(F.col("lower"), list(queries.values())))
    found = texts.select("id", *(find_spans(F.col("text"), rule.pattern, answers(F.col("entry"), queries[rule.kind]), rule.keep).alias(rule.kind)
                                 for rule in rules))
    base = [rule.kind for rule in BASE_RULES]
    return found.select(F.col("id").alias(id_col), *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in base),
                        F.sha2(written(labelled({k: F.col(k) for k in base})), 256).alias("base_sha256"),
                        written(labelled({rule.kind: F.col(rule.kind) for rule in rules})).alias("spans"))
