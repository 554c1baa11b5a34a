"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of the document's word shingles. Two fingerprints are linked when they
differ in few bits, and documents connected by links form a group.

Finding all links uses the pigeonhole principle with unequal thresholds. The
bits are split into parts; if two fingerprints differ in at most r bits and the
parts' thresholds add up to r - parts + 1, then in some part they differ by no
more than its threshold. Bits that tend to agree or differ together go to the
same part, and the thresholds come from a dynamic program over the number of
candidates each would cause. A part with threshold t is probed through keys
that leave out t of its bits, so fingerprints within t bits there share a key.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.tables import written
from runlens.operators.graph import link_components

BITS = 64
SEED = 42
#: Fingerprints under one key that are compared with each other directly. A larger
#: key is searched through midpoints instead, whose groups are bounded.
DIRECT = 4096
#: Cost of one key row against one comparison of two fingerprints.
ROW_COST = 200.0


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """The fingerprint as a signed 64-bit number; zero without words."""
    words = text.lower().split() if text else []  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = np.array([digest(line, SEED)], np.uint64)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends[:-shingle])).tolist()
        hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())),
                             np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Adds the SimHash fingerprint (bigint) of every whole text; NULL counts as empty."""

    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(into, prints(F.col(text).cast("binary")))


def as_hex(fingerprint: str):
    """Sixteen lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(F.col(fingerprint)), 16, "0"))


# Planning the parts -----------------------------------------------------------

def bit_statistics(prints: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many have both set."""

    def partial(batches):
        both = np.zeros((BITS, BITS))
        for pdf in batches:
            for at in range(0, len(pdf), 1 << 16):
                v = pdf[column].to_numpy(np.int64)[at:at + (1 << 16)].astype(">i8").view(np.uint8).reshape(-1, 8)
                bits = np.unpackbits(v, axis=1).astype(np.float32)
                both += bits.T @ bits
        yield pd.DataFrame({"at": np.arange(BITS * BITS), "n": both.ravel()})

    rows = (prints.select(column).mapInPandas(partial, "at int, n double")
            .groupBy("at").agg(F.sum("n").alias("n")).collect())
    both = np.zeros(BITS * BITS)
    for r in rows:
        both[r["at"]] = r["n"]
    return prints.count(), both.reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Splits the bits into equal parts, each grown by the bit most correlated with it."""
    share = both / max(n, 1)
    p = np.diag(share)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    strength = np.abs((share - np.outer(p, p)) / np.outer(spread, spread))
    free, out = set(range(BITS)), []
    for k in range(parts):
        size = BITS * (k + 1) // parts - BITS * k // parts
        part = [min(free)]
        free.discard(part[0])
        while len(part) < size:
            best = max(sorted(free), key=lambda b: strength[b, part].mean())
            part.append(best)
            free.discard(best)
        out.append(sorted(part))
    return out


def _cost(n: int, differ: np.ndarray, threshold: int) -> float:
    """Key rows and comparisons that a part with this threshold is expected to cause."""
    if threshold < 0:
        return 0.0
    width, odds = len(differ), np.array([1.0])
    for q in differ:  # the number of differing bits of two fingerprints, bit by bit
        odds = np.convolve(odds, [1 - q, q])
    pairs = sum(odds[d] * comb(width - d, threshold - d) for d in range(threshold + 1))
    return ROW_COST * n * comb(width, threshold) + n * n / 2 * pairs


def plan_parts(n: int, both: np.ndarray, radius: int) -> list[tuple[list[int], int]]:
    """The cheapest parts and thresholds that still find every pair within the radius."""
    n = max(n, 1)  # so that no plan is free, not even for an empty table
    p = np.diag(both) / n
    differ, best = 2 * p * (1 - p), None
    for count in range(1, radius + 2):
        parts = correlated_parts(n, both, count)
        total = radius - count + 1
        # state: spent thresholds -> (cost, thresholds); -1 leaves a part out and frees one for another
        state = {0: (0.0, [])}
        for part in parts:
            costs = {t: _cost(n, differ[part], t) for t in range(-1, min(radius, len(part)) + 1)}
            grown: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, chosen) in state.items():
                for t, c in costs.items():
                    if spent + t not in grown or cost + c < grown[spent + t][0]:
                        grown[spent + t] = (cost + c, chosen + [t])
            state = grown
        cost, chosen = state[total]
        if best is None or cost < best[0]:
            best = (cost, [(part, t) for part, t in zip(parts, chosen) if t >= 0])
    return best[1]


def _mask(bits) -> int:
    """A signed 64-bit mask; bit 0 is the most significant."""
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


# Links ------------------------------------------------------------------------

def _spanning_links(values: np.ndarray, radius: int) -> list[dict]:
    """Links that connect what is connected by pairs within the radius, one less than members at most."""
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
    label = np.arange(len(values))
    while True:
        low = np.where(near, label[None, :], len(values)).min(axis=1)
        low = low[low]
        if (low == label).all():
            break
        label = low
    return [{"a": int(values[i]), "b": int(values[k])} for i, k in enumerate(label.tolist()) if i != k]


def near_links(prints: DataFrame, column: str, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within the radius.

    Pairs that are connected through other links may be left out. A key with
    more than DIRECT fingerprints goes through midpoints: two fingerprints differ
    in at most r bits exactly if some value lies within r/2 (rounded up) of one and
    r/2 (rounded down) of the other. At most as many fingerprints as a ball of that
    radius has values can share a midpoint, so no group is unbounded.
    """
    n, both = bit_statistics(prints, column)
    keys = [(k, _mask(set(part) - set(left_out)))
            for k, (part, t) in enumerate(plan_parts(n, both, radius))
            for left_out in combinations(part, t)]
    key = F.explode(F.array(*[F.struct(F.lit(m).alias("mask"), F.col(column).bitwiseAND(F.lit(m)).alias("value"))
                              for _, m in keys]))
    keyed = prints.select(F.col(column).alias("fp"), key.alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    hot = sizes.where(F.col("n") > DIRECT).select("key").checkpoint()

    @F.pandas_udf("array<struct<a: bigint, b: bigint>>")
    def links(groups: pd.Series) -> pd.Series:
        return pd.Series([_spanning_links(np.asarray(g, np.int64), radius) for g in groups])

    small = keyed if hot.isEmpty() else keyed.join(hot, "key", "left_anti")
    found = (small.groupBy("key").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
             .select(F.explode(links("fps")).alias("l")).select("l.a", "l.b"))
    if not hot.isEmpty():
        found = found.unionByName(_links_by_midpoint(keyed.join(hot, "key", "left_semi").select("fp").distinct(), radius))
    return found.distinct()


def _links_by_midpoint(prints: DataFrame, radius: int) -> DataFrame:
    """Links through values halfway between two fingerprints, in groups of bounded size."""
    near, far = radius // 2, radius - radius // 2
    flips = np.array([_mask(c) for d in range(far + 1) for c in combinations(range(BITS), d)], np.int64)
    inner = sum(comb(BITS, d) for d in range(near + 1))

    def midpoints(batches):
        for pdf in batches:
            for fp in pdf["fp"].to_numpy(np.int64):
                yield pd.DataFrame({"fp": fp, "mid": fp ^ flips, "inner": np.arange(len(flips)) < inner})

    around = prints.mapInPandas(midpoints, "fp bigint, mid bigint, inner boolean")
    # The smallest of those nearby is within the radius of all others if one of the two is an inner one.
    low = F.min(F.when(F.col("inner"), F.col("fp")))
    grouped = around.groupBy("mid").agg(low.alias("b"), F.collect_set("fp").alias("fps"))
    return (grouped.where(F.col("b").isNotNull() & (F.size("fps") > 1))
            .select(F.explode("fps").alias("a"), "b").where("a != b").distinct())


def grouped_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Adds ``root``, equal for fingerprints that links connect, to a table of distinct fingerprints."""
    groups = link_components(near_links(distinct.select("fingerprint"), "fingerprint", radius), "a", "b")
    return distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("component_id", "fingerprint")).drop("component_id")


def near_duplicate_groups(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Every document's fingerprint and the smallest document id its group holds.

    ``docs`` needs doc_id and text; other columns are ignored. Ids may be NULL or
    repeated and texts NULL or empty: texts without words have fingerprint zero and are
    linked like any other, and a group whose ids are all NULL has a NULL component_id.
    Returns doc_id, fingerprint (bigint) and component_id, one row per input row.
    """
    rows = written(with_fingerprint(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"),
                   "fingerprints")
    grouped = grouped_fingerprints(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint(), radius)
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The smallest id stays, NULL ids last; among equal ids the text of least hash, and
    of fully repeated rows one.
    """
    text_hash = F.xxhash64("text")
    rows = written(with_fingerprint(docs.select("doc_id", "text"), shingle).select(
        "doc_id", text_hash.alias("text_hash"), "fingerprint"), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash"))
    best = rows.groupBy("fingerprint").agg(first.alias("best")).checkpoint()
    kept = (grouped_fingerprints(best, radius).groupBy("root").agg(F.min("best").alias("best"))
            .select(F.col("best.doc_id").alias("__id"), F.col("best.text_hash").alias("__hash"))).checkpoint()
    same = lambda id_, hash_: (F.col("__hash") == hash_) & F.col("__id").eqNullSafe(id_)
    copies = (rows.join(kept, same(F.col("doc_id"), F.col("text_hash")), "left_semi").groupBy("doc_id", "text_hash")
              .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
                  F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))).checkpoint()
    keyed = docs.withColumn("__text_hash", text_hash)
    match = same(F.col("doc_id"), F.col("__text_hash"))
    if copies.isEmpty():
        return keyed.join(kept, match, "left_semi").drop("__text_hash")
    single = keyed.join(kept.exceptAll(copies), match, "left_semi")
    repeated = keyed.join(copies, match, "left_semi").dropDuplicates(["doc_id", "__text_hash"])
    return single.unionByName(repeated).drop("__text_hash")
