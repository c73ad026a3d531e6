"""Vectorised word and shingle hashing for text batches.

A word is a maximal run of bytes outside the ASCII white space set (space and 0x09 to 0x0D) with
A-Z lower-cased. Words and word n-grams are identified by 64-bit hashes that depend on nothing but
their bytes, so they agree between tasks, executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes of text hashed at once; the arrays for them take about 60 times as much.
CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: nearby inputs get unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = _byte_values()
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept up to the usual chunk length."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, CHUNK_BYTES + 64), base & _MASK, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 4 * CHUNK_BYTES:
            _POWERS[base] = known
    return known[:n]


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts in order, and each text's word count."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def chunks(texts: Sequence[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 in runs of about ``limit`` bytes, each with its first position.

    A longer text forms a run of its own; a null reads as an empty text.
    """
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if text else b""
        if run and size + len(data) > limit:
            yield first, run
            first, run, size = i, [], 0
        run.append(data)
        size += len(data)
    if run:
        yield first, run


def shingle_sets(texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``width``-word shingles as ascending hashes.

    A text of fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    steps = np.array([pow(_BASE, 2 * k + 3, 1 << 64) for k in range(width)], dtype=np.uint64)
    for _, run in chunks(texts):
        words, counts = word_hashes(run)
        whole = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k, step in enumerate(steps):
            whole += words[k:k + len(whole)] * step
        whole = mix(whole)
        at = 0
        for n in counts.tolist():
            if n >= width:
                yield np.unique(whole[at:at + n - width + 1])
            elif n:
                yield mix((words[at:at + n] * steps[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n))
            else:
                yield np.zeros(0, dtype=np.uint64)
            at += n
