"""Near-duplicate vectors by the order of their nearest reference points.

A bounded sample of well separated vectors serves as pivots. Each vector is described by
its NEAREST pivots in order, and close vectors share most of them. An inverted list
for every two pivots holds the vectors that have both in their description, so vectors
that share at least two pivots meet, and their cosine is computed there in full. A pair counts only
in the list of its two lowest shared pivots, so pairs need not be written out to count each
once. Lists of any size are compared in blocks, and exact copies are one vector with a count.

The index can miss a pair that shares fewer than two pivots. Among random vectors of 64
dimensions with 256 pivots these are 1.7% of pairs at cosine 0.95 and 0.1% at 0.98.
"""

from __future__ import annotations

from itertools import combinations
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm.tables import written
from runlens.operators.graph import link_components

NEAREST = 5
#: Vectors that a list should hold on average. The number of pivots follows from it, within bounds.
LIST_SIZE = 1000
FEWEST_PIVOTS, MOST_PIVOTS = 64, 2048
#: Sampled vectors closer than this cosine to a pivot are no pivots themselves.
PIVOT_GAP = 0.8
#: Vectors that are compared with as many others at once.
BLOCK = 2048


def usable(vector: str) -> Column:
    """True for vectors with finite components only, at least one of them not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Each row with length one, in double precision; very large and very small components included."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, column: str, number: int) -> dict[int, np.ndarray]:
    """At most ``number`` pivots for each number of dimensions, from a sample of four times as many vectors.

    The sample takes the lowest hashes, so it is the same on every run.
    """
    sample = vectors.select(column).orderBy(F.xxhash64(column), column).limit(4 * number).toArrow()[column]
    rows = [v.values.to_numpy(zero_copy_only=False) for v in sample]
    found = {}
    for size in {len(r) for r in rows}:
        kept, n = np.empty((number, size)), 0
        for v in unit_rows(np.stack([r for r in rows if len(r) == size])):
            if n < number and (kept[:n] @ v < PIVOT_GAP).all():
                kept[n], n = v, n + 1
        found[size] = kept[:n]
    return found


def with_description(vectors: DataFrame, column: str, pivots: dict[int, np.ndarray], kind: str) -> DataFrame:
    """Replaces a vector by ``near``, its nearest pivots in order, and ``raw``, its components of type ``kind`` as bytes.

    Pivots that are missing for a full description are the same for all vectors.
    """

    @F.pandas_udf("near array<int>, raw binary")
    def describe(values: pd.Series) -> pd.DataFrame:
        near, sizes = [None] * len(values), values.map(len).to_numpy()
        for size in np.unique(sizes).tolist():
            at, points = np.flatnonzero(sizes == size), pivots.get(size, np.empty((0, size)))
            closeness = unit_rows(np.stack(values.iloc[at].to_list())) @ points.T
            missing = list(range(len(points), NEAREST))
            for i, row in zip(at.tolist(), np.argsort(-closeness, axis=1, kind="stable")[:, :NEAREST].tolist()):
                near[i] = row + missing
        return pd.DataFrame({"near": near, "raw": [v.astype(kind).tobytes() for v in values]})

    return vectors.withColumn("__d", describe(F.col(column))).select(*[c for c in vectors.columns if c != column], "__d.*")


# Comparing the lists ------------------------------------------------------------

def connecting_rows(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and column of a table of links, the lowest row that it is connected with.

    Rows without links have themselves, columns without links -1.
    """
    n = len(near)
    rows = np.arange(n)
    while True:
        columns = np.where(near, rows[:, None], n).min(axis=0)
        lower = np.minimum(np.where(near, columns[None, :], n).min(axis=1), rows)
        lower = lower[lower]
        if (lower == rows).all():
            return rows, np.where(columns < n, columns, -1)
        rows = lower


def _list_links(key: str, group: pd.DataFrame, kind: str, least: float) -> pd.DataFrame | None:
    """Compares two blocks of a list: how many links each vector gains, and a vector it is connected with."""
    _, low, high, first, second = map(int, key.split())
    own = group["own"].to_numpy()
    left, right = np.flatnonzero(own == first), np.flatnonzero(own == second)
    if not (len(left) and len(right)):
        return None
    # A pair that shares a further pivot below the list's higher one is counted in another list.
    near_pivots = np.stack(group["near"].to_list())
    lower = np.where((near_pivots < high) & (near_pivots != low), near_pivots, -1)
    names, at = np.unique(lower, return_inverse=True)
    holds = np.zeros((len(group), len(names)), np.float32)
    np.put_along_axis(holds, at.reshape(lower.shape), 1, axis=1)
    holds = holds[:, names >= 0]
    if (holds.all(axis=0)).any():
        return None
    vectors = unit_rows(np.frombuffer(b"".join(group["raw"]), kind).reshape(len(group), -1))
    near = vectors[left] @ vectors[right].T >= least
    if first == second:
        np.fill_diagonal(near, False)
    if near.any():
        near &= holds[left] @ holds[right].T == 0
    if not near.any():
        return None
    copies, gained, to = group["copies"].to_numpy(), np.zeros(len(group), np.int64), np.arange(len(group))
    rows, columns = connecting_rows(near | np.eye(len(left), dtype=bool) if first == second else near)
    if first != second:
        gained[right] = copies[left] @ near
        to[right] = np.where(columns < 0, right, left[columns])
    gained[left] = near @ copies[right]
    to[left] = left[rows]
    some, node = np.flatnonzero(gained), group["node"].to_numpy()
    return pd.DataFrame({"node": node[some], "links": gained[some], "other": node[to[some]]})


def _groups(batches, key: str):
    """Runs of rows with an equal ``key``, also where they continue in the next batch."""
    name, held = None, []
    for batch in batches:
        names = batch[key].to_numpy()
        cuts = np.flatnonzero(names[1:] != names[:-1]) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            if a < b and names[a] != name:
                if held:
                    yield name, pd.concat(held)
                name, held = names[a], []
            held.append(batch.iloc[a:b])
    if held:
        yield name, pd.concat(held)


def near_links(described: DataFrame, kind: str, least: float) -> DataFrame:
    """Links between vectors with a cosine of at least ``least``: node, links (copies counted) and another node
    that it is connected with. A node has one row for each list that it gains links in."""
    near = F.array_sort("near")
    two = [F.concat_ws(" ", F.length("raw"), F.get(near, F.lit(i)), F.get(near, F.lit(k))) for i, k in combinations(range(NEAREST), 2)]
    listed = described.withColumn("list", F.explode(F.array(*two)))
    # Written, so that Spark knows its size and joins it without moving the vectors where it is small.
    long = written(listed.groupBy("list").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK), "long_lists")
    blocks = F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1)).cast("int")
    meets = F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: F.concat_ws(
        " ", "list", F.least(b, F.col("own")), F.greatest(b, F.col("own"))))
    dealt = (listed.join(long, "list", "left").withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .select("node", "copies", "near", "raw", "own", F.explode(meets).alias("meeting")))

    def compare(batches):
        for key, group in _groups(batches, "meeting"):
            found = _list_links(key, group, kind, least) if len(group) > 1 else None
            if found is not None:
                yield found

    return dealt.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(compare, "node string, links bigint, other string")


def near_duplicate_vectors(vectors: DataFrame, least: float) -> DataFrame:
    """How many others each vector is linked with, and the smallest id that links lead to.

    ``vectors`` needs vec_id (a whole number) and embedding (an array of float or double); other columns are
    ignored. Two vectors are linked when their cosine in double precision is at least ``least``.
    Vectors that are NULL, empty, zero or hold NULL or non-finite components have no links, and vectors
    with different numbers of dimensions are never linked. Ids may repeat or be NULL: each row is a vector of its own, and
    a group of NULL ids only has a NULL component_id. Returns vec_id, n_links, component_id and kept, one row
    per input row; ``kept`` is true where the row has its group's smallest id.
    """
    kind = "f4" if isinstance(vectors.schema["embedding"].dataType.elementType, T.FloatType) else "f8"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", usable("embedding").alias("good"))
    same = [F.xxhash64("embedding").alias("h1"), F.xxhash64("embedding", F.lit(1)).alias("h2")]
    # Text that sorts like the smallest id of a vector's copies (NULL last), so the smallest node of a group names it.
    first = F.col("first_id")
    sign = F.lit(-(1 << 63))
    node = F.concat(F.when(first.isNull(), "1").otherwise("0"), F.lpad(F.hex(F.coalesce(first, sign).bitwiseXOR(sign)), 16, "0"),
                    F.hex("h1"), F.lit("-"), F.hex("h2"))
    distinct = written(rows.where("good").groupBy(*same).agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"), F.first("embedding").alias("embedding"))
        .withColumn("node", node), "distinct_vectors")
    # Each vector is in NEAREST * (NEAREST - 1) / 2 of about pivots ** 2 / 2 lists.
    number = min(max(isqrt(distinct.count() * NEAREST * (NEAREST - 1) // LIST_SIZE), FEWEST_PIVOTS), MOST_PIVOTS)
    pivots = choose_pivots(distinct, "embedding", number)
    described = written(with_description(distinct.select("node", "copies", "embedding"), "embedding", pivots, kind), "described_vectors")
    links = written(near_links(described, kind, least), "vector_links")
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = link_components(links, "node", "other")
    by_vector = (distinct.join(totals, "node", "left").join(named, "node", "left").select(
        "h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "node").alias("root")))
    root_id = F.when(F.col("root").startswith("0"), F.conv(F.substring("root", 2, 16), 16, -10).cast("long").bitwiseXOR(sign))
    linked = rows.where("good").select("vec_id", *same).join(by_vector, ["h1", "h2"]).select("vec_id", "n_links", root_id.alias("component_id"))
    alone = rows.where("NOT good").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
