"""Importance resampling: draws the documents that look most like a target set.

Runs of one to three words are hashed into buckets. A bucket's gain is the logarithm
of how much more frequent it is in the target than in the corpus, and a document's
weight the sum of its runs' gains, looked up in one array. Noise made from a hash of
the document's id (of Gumbel distribution) turns the highest scores into a draw without
replacement, whose odds follow the weights. All candidates are ranked by a distributed
radix sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.radix_sort import with_rank
from runlens.llm.tables import written

BUCKETS = 10_000
LONGEST_RUN = 3
#: Scores are whole thousandths.
UNIT = 1000
#: Bytes of a text that are cut into words at once.
PIECE = 1 << 20
#: Lower-cases A-Z and blanks all other ASCII characters than letters and digits.
_CLEAN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def text_buckets(text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and the buckets of all runs of words, piece by piece of a text."""
    text, at = (text or b"").translate(_CLEAN), 0
    last: list[int | None] = [None] * (LONGEST_RUN - 1)  # by length, the run up to the piece's beginning
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        words, at = text[at:end].split(), end
        following = [b" " + w for w in words]
        runs = list(map(crc32, words))
        found = list(runs)
        for k in range(LONGEST_RUN - 1):
            shorter = runs[:-1] if last[k] is None else [last[k], *runs[:-1]]
            last[k] = runs[-1] if runs else last[k]
            runs = list(map(crc32, following[len(words) - len(shorter):], shorter)) if words else []
            found += runs
        yield len(words), np.array(found, np.int64) % BUCKETS


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts. One number a bucket comes to the driver."""

    def partial(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch["text"]:
                for _, buckets in text_buckets(value):
                    total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = (docs.select(F.col(text).cast("binary").alias("text")).mapInPandas(partial, "bucket int, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(BUCKETS, np.int64)
    for r in rows:
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log ratio of each bucket's smoothed frequencies, rounded down to thousandths."""
    odds = ((target + 1.0) * (float(corpus.sum()) + BUCKETS)) / ((corpus + 1.0) * (float(target.sum()) + BUCKETS))
    return np.floor(UNIT * np.log(odds)).astype(np.int64)


def with_weight(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Adds ``found``: n_words, n_features and weight of every whole text (NULL counts as empty)."""

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(texts), 3), np.int64)
        for i, value in enumerate(texts):
            for words, buckets in text_buckets(value):
                out[i] += words, len(buckets), gains[buckets].sum()
        return pd.DataFrame(out, columns=["n_words", "n_features", "weight"])

    return docs.withColumn("found", weigh(F.col(text).cast("binary")))


def resampled(docs: DataFrame, target: DataFrame, percent: int, least_words: int, seed: int) -> DataFrame:
    """Weight, score and, for the drawn documents, rank of every document.

    ``docs`` needs doc_id and text, ``target`` text; other columns are ignored. Of the documents
    with ``least_words`` words or more, ``percent`` in a hundred (rounded down) are drawn by
    score, ties going to the smaller id. NULL and empty texts weigh nothing. A NULL id takes its noise
    from an empty one and loses ties. Rows with the same id and text have equal scores and are drawn one by
    one; an empty table gives none, and an empty target none that it favours. Returns doc_id, n_words,
    n_features, weight, score and rank (bigint), one row per document.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-UNIT * F.log(-F.log(uniform)))
    scored = written(with_weight(docs.select("doc_id", "text"), gains).select(
        F.col("doc_id").cast("long").alias("doc_id"), "found.*", (F.col("found.weight") + noise).alias("score")), "importance")
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = with_rank(scored.where(enough).withColumns({
        "__down": -F.col("score"), "__no_id": F.col("doc_id").isNull().cast("long"), "__id": F.coalesce("doc_id", F.lit(0).cast("long"))}),
        ["__down", "__no_id", "__id"], "rank").select(*scored.columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    return ranked.unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))
