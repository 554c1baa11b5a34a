"""Quality rules on whole texts, with repetition measured by suffix arrays.

The suffixes of a text's word sequence are sorted by prefix doubling. Neighbours in
that order share the longest prefixes, so their common prefixes (the LCP intervals)
give every maximal repeated word sequence. A text fails if those of some length
cover too much of it or the longest one is too long. Many texts are sorted at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 8
#: Texts are sorted together up to about this many words; a longer text is sorted alone.
CHUNK_WORDS = 1 << 19
SYMBOLS, SPACE = list(b"#*$%&|<>"), list(b" \t\n\x0b\x0c\r")


@dataclass(frozen=True)
class Limits:
    """What a text may have at most. Repeats count from ``repeat_words`` words on."""

    least_words: int = 20
    window_share: float = 0.30
    repeat_words: int = 4
    repeat_share: float = 0.40
    longest_repeat: int = 100


def _sorted_ranks(first: np.ndarray, end: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of the suffixes by their first 1, 2, 4, ... words, until no two are equal.

    ``first`` numbers the words so that no number occurs in two texts, ``end`` is where each
    position's text ends. Equal ranks mean equal prefixes. Also returns the final ranks.
    """
    n = len(first)
    order = np.argsort(first, kind="stable")
    new = np.r_[True, first[order][1:] != first[order][:-1]] if n else np.zeros(0, bool)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels = [rank.astype(np.int32)]
    tied, size = order[~(new & np.r_[new[1:], True])], 1
    while len(tied):
        own = rank[tied]
        ahead = np.where(tied + size < end[tied], rank[np.minimum(tied + size, n - 1)] + 1, 0)
        by = np.argsort(own * (n + 1) + ahead, kind="stable")
        tied, own, ahead = tied[by], own[by], ahead[by]
        at = np.arange(len(tied))
        group = np.r_[True, own[1:] != own[:-1]]
        new = group | np.r_[True, ahead[1:] != ahead[:-1]]
        rank[tied] = own + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        levels.append(rank.astype(np.int32))
        tied, size = tied[~(new & np.r_[new[1:], True])], size * 2
    return levels, rank


def repeat_lengths(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each position, the words of the longest sequence there that also starts elsewhere in its text."""
    levels, rank = _sorted_ranks(first, end)
    n = len(first)
    if n < 2:
        return np.zeros(n, np.int64)
    order = np.argsort(rank)
    a, b = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        i, j = a + common, b + common
        inside = (i < end[a]) & (j < end[b])
        i, j = np.minimum(i, n - 1), np.minimum(j, n - 1)
        common += np.where(inside & (levels[k][i] == levels[k][j]), 1 << k, 0)
    longest = np.zeros(n, np.int64)
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    return longest


def _covered(length: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Words per text inside any of the spans [position, position + length)."""
    reach = np.maximum.accumulate(np.arange(len(length)) + length)
    return np.add.reduceat(reach > np.arange(len(length)), starts)


def repetition(texts: list[list[bytes]], repeat_words: int) -> np.ndarray:
    """Per non-empty text: words in repeated windows, words in repeats, and the longest repeat."""
    sizes = np.array([len(t) for t in texts])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    number: dict[bytes, int] = {}
    words = np.array([number.setdefault(w, len(number)) for t in texts for w in t], np.int64)
    text_no = np.repeat(np.arange(len(texts)), sizes)
    longest = repeat_lengths(text_no * len(number) + words, np.repeat(starts + sizes, sizes))
    return np.c_[_covered(np.where(longest >= WINDOW, WINDOW, 0), starts),
                 _covered(np.where(longest >= repeat_words, longest, 0), starts), np.maximum.reduceat(longest, starts)]


def text_measures(texts: list[bytes | None], repeat_words: int) -> np.ndarray:
    """Words, their code points, symbols, repeated lines, and the three repetition measures."""
    out = np.zeros((len(texts), 7), np.int64)
    waiting: list[tuple[int, list[bytes]]] = []

    def sort_waiting():
        if waiting:
            out[[k for k, _ in waiting], 4:] = repetition([w for _, w in waiting], repeat_words)
            waiting.clear()

    held = 0
    for k, text in enumerate(texts):
        words = text.split() if text else []
        if text:
            c = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            lines = [line for line in text.split(b"\n") if line.strip()]
            # Bytes 0x80 to 0xBF continue a code point.
            out[k, :4] = len(words), len(text) - c[0x80:0xC0].sum() - c[SPACE].sum(), c[SYMBOLS].sum(), \
                len(lines) - len(set(lines))
        if words:
            if held + len(words) > CHUNK_WORDS:
                sort_waiting()
                held = 0
            waiting.append((k, words))
            held += len(words)
    sort_waiting()
    return out


def with_quality_rules(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Adds the measures of every whole text and whether it passes.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_covered_words,
    longest_repeat, base_failed (too short, or too many words in repeated windows) and kept.
    Columns of these names are replaced. NULL and empty texts have no words and fail as too short.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"]

    @F.pandas_udf(", ".join(f"{n} bigint" for n in names))
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(text_measures(texts.tolist(), limits.repeat_words), columns=names)

    measured = docs.drop(*names).withColumn("__m", measures(F.col("text").cast("binary"))).select("*", "__m.*").drop("__m")
    failed = (F.col("n_words") < limits.least_words) | (
        100 * F.col("n_repeat_words") > round(100 * limits.window_share) * F.col("n_words"))
    repeats = (F.col("n_covered_words") > limits.repeat_share * F.col("n_words")) | (
        F.col("longest_repeat") > limits.longest_repeat)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repeats)
