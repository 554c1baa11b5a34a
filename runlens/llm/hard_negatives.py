"""Hard negatives for contrastive training, found by a vertical scan of the vectors.

For every anchor the best rows of its own label are its positives, and its hard negatives are the best
rows of other labels that score just below a positive. Rows are stored column by column
in blocks. An anchor reads the columns in the order of its own largest components and
keeps a running score. The smallest and largest value of every column bound what the columns
still unread can add, so more and more rows drop out of the candidate bitmap, until only rows are left whose
scores are known in full.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.tables import written

#: Rows and anchors that meet in one task at most, on average.
ROWS, ANCHORS = 8192, 8192
#: Shares of the columns after which candidates are checked.
CHECKS = (0.5, 0.65, 0.8, 0.9)
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


class Columns:
    """A block of whole-number vectors by column, with the range of each column."""

    def __init__(self, vectors: Sequence[np.ndarray], ids: np.ndarray):
        order = np.argsort(ids, kind="stable")  # so that equal scores stay in the order of ids
        self.ids, self.values = ids[order], np.ascontiguousarray(np.stack(vectors)[order].T)
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def best(self, anchor: np.ndarray, windows: Sequence[tuple[int, int]], most: int, without: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores (both ends included), the ids and scores of its ``most`` best rows.

        Higher scores come first, ties by smaller id. Rows with the id ``without`` are left out.
        """
        reads = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.minimum(anchor * self.low, anchor * self.high)[reads], np.maximum(anchor * self.low, anchor * self.high)[reads]
        alive, score, done = np.flatnonzero(self.ids != without), None, 0
        for share in (*CHECKS, 1.0):
            upto = max(done, int(len(reads) * share))
            part, done = reads[done:upto], upto
            rows = self.values[part] if len(alive) == len(self.ids) else self.values[np.ix_(part, alive)]
            score = anchor[part] @ rows + (0 if score is None else score)
            least, greatest = score + ends[0][done:].sum(), score + ends[1][done:].sum()
            keep = np.zeros(len(alive), bool)
            for low, high in windows:
                inside = (greatest >= low) & (least <= high)
                sure = least[inside & (least >= low) & (greatest <= high)]
                if len(sure) > most:  # as many rows are surely as good as the last of these
                    inside &= greatest >= np.partition(sure, len(sure) - most)[len(sure) - most]
                keep |= inside
            alive, score = alive[keep], score[keep]
        order = np.argsort(-score, kind="stable")
        alive, score = alive[order], score[order]
        found = []
        for low, high in windows:
            at = np.flatnonzero((score >= low) & (score <= high))[:most]
            found.append((self.ids[alive[at]], score[at]))
        return found


def _dealt(rows: DataFrame, anchors: DataFrame, cells: list[str]):
    """Rows and anchors grouped so that each anchor meets every row with equal ``cells`` once."""
    per_cell = rows.groupBy(*cells).agg(F.count(F.lit(1)).alias("n"))
    shares = per_cell.join(anchors.groupBy(*cells).agg(F.count(F.lit(1)).alias("m")), cells).select(
        *cells, F.ceil(F.col("n") / ROWS).cast("int").alias("__rows"), F.ceil(F.col("m") / ANCHORS).cast("int").alias("__anchors"))
    own = lambda parts: F.pmod(F.xxhash64("vec_id"), F.col(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    key = [*cells, "__row_part", "__anchor_part"]
    left = rows.join(shares, cells).withColumn("__row_part", own("__rows")).withColumn("__anchor_part", each("__anchors"))
    right = anchors.join(shares, cells).withColumn("__anchor_part", own("__anchors")).withColumn("__row_part", each("__rows"))
    left, right = left.drop("__rows", "__anchors"), right.drop("__rows", "__anchors")
    return left.groupBy(*key).cogroup(right.toDF(*right.columns).groupBy(*key))  # renamed, as both may stem from one table


def prepared(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and the components times ``scale``, rounded down, of the rows that take part.

    Rows with a NULL id, label, vector or component, or a non-finite one, don't. Of rows with the same id the least does.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    least = (good.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct("label", whole.alias("vector")).alias("row"))
             .groupBy("vec_id").agg(F.min("row").alias("row")))
    return written(least.select("vec_id", "row.*", F.size("row.vector").alias("dims")), "whole_vectors")


def best_positives(rows: DataFrame, anchors: DataFrame, most: int) -> DataFrame:
    """For each anchor its ``most`` best other rows of the same label: anchor_id, positive_id, positive_score."""

    def scan(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(anchors):
            block = Columns(rows["vector"].to_list(), rows["vec_id"].to_numpy())
            for anchor, vector in zip(anchors["vec_id"], anchors["vector"]):
                (ids, scores), = block.best(vector, [(_LOWEST, _HIGHEST)], most, anchor)
                out.append(pd.DataFrame({"anchor_id": anchor, "positive_id": ids, "positive_score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []}, dtype="int64")

    found = _dealt(rows, anchors, ["label", "dims"]).applyInPandas(scan, "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("__k", F.row_number().over(best)).where(F.col("__k") <= most).drop("__k")


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """The best rows of other labels that score no more than a positive, for each anchor and positive.

    ``rows`` and ``anchors`` have the columns of ``prepared``; a row may be an anchor too. The score of two rows
    is their inner product, which must fit into 64 bits. An anchor's positives are its ``positives`` best other rows of
    its label. For each, the ``negatives`` best rows of other labels are returned whose score lies between
    ``least_percent`` percent of the positive's and the positive's own; ties go to the smaller id. Only vectors with
    equally many dimensions are compared. Anchors without positives, and positives without such rows, return nothing. Returns anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score.
    """
    found = written(best_positives(rows, anchors, positives), "positives")
    per_anchor = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_score", "positive_id")).alias("positives"))

    def scan(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out, blocks = [], {}
        if len(rows) and len(anchors):
            for label in anchors["label"].unique():
                others = rows[rows["label"] != label]
                if len(others):
                    blocks[label] = Columns(others["vector"].to_list(), others["vec_id"].to_numpy())
                for a in anchors[anchors["label"] == label].itertuples() if len(others) else []:
                    windows = [(-(-least_percent * p["positive_score"] // 100), p["positive_score"]) for p in a.positives]
                    for p, (ids, scores) in zip(a.positives, blocks[label].best(a.vector, windows, negatives, a.vec_id)):
                        out.append(pd.DataFrame({"anchor_id": a.vec_id, "positive_id": p["positive_id"], "negative_id": ids,
                                                 "positive_score": p["positive_score"], "negative_score": scores}))
                blocks.clear()
        columns = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pd.concat(out) if out else pd.DataFrame({c: [] for c in columns}, dtype="int64")

    near = _dealt(rows, anchors.join(per_anchor, "vec_id"), ["dims"]).applyInPandas(
        scan, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
