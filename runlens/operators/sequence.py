"""The previous row within a numbered sequence, without a window per group.

A window partitioned by run would send a run holding a large share of all
snapshots to one task. Snapshots are numbered, so the rows are instead
grouped on (group, number) together with a copy of themselves keyed on
(group, number + 1): one shuffle, spread over every number of a hot group,
after which each key holds the row itself and the row numbered one below.
Every row then falls into one of three cases:

- both present: the row's predecessor is the row numbered one below;
- only the row: it starts a segment (first of its group, or after a gap);
- only the copy: the row numbered one below ends a segment.

Only segment starts still need a predecessor, the last segment end before
them. That search runs over segment boundaries alone (about two rows per
group when numbers count up without gaps), not over every row.

The grouping collects each side as a set, so exact copies of a row are
merged on the map side before the shuffle and count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, group: str, seq: str, cols: Sequence[str]) -> DataFrame:
    """Distinct rows of ``df`` with ``prev_<seq>`` and ``prev_<c>`` for each c in cols:
    the values of the row with the largest ``seq`` below this row's, within the same
    group (NULL for the first row). ``seq`` is an integer column unique within each
    group; rows with a NULL ``seq`` get no predecessor and are nobody's predecessor.
    """
    rest = [c for c in df.columns if c not in (group, seq)]
    prev_names = [f"prev_{seq}", *[f"prev_{c}" for c in cols]]
    empty_row = F.lit(None).cast(df.select(F.struct(*rest).alias("r")).schema["r"].dataType)
    empty_prev = F.lit(None).cast(df.select(F.struct(seq, *cols).alias("p")).schema["p"].dataType)
    # One scan emits both keyed copies of each row.
    as_row = F.struct(F.col(group).alias(group), F.col(seq).alias(seq), F.struct(*rest).alias("__r"),
                      empty_prev.alias("__p"))
    as_prev = F.when(F.col(seq).isNotNull(), F.struct(
        F.col(group).alias(group), (F.col(seq) + 1).alias(seq), empty_row.alias("__r"),
        F.struct(seq, *cols).alias("__p")))
    keyed = (df.select(F.inline(F.array(as_row, as_prev)))
             .where(F.col("__r").isNotNull() | F.col("__p").isNotNull()))
    sides = keyed.groupBy(group, seq).agg(F.collect_set("__r").alias("__rows"), F.collect_set("__p").alias("__prevs"))
    has_row, has_prev = F.size("__rows") > 0, F.size("__prevs") > 0

    def unpack(frame: DataFrame, row: str, prev: str) -> DataFrame:
        return frame.select(group, seq, *[F.col(f"{row}.{c}").alias(c) for c in rest],
                            *[F.col(f"{prev}.{c}").alias(n) for c, n in zip([seq, *cols], prev_names)])

    matched = unpack(sides.where(has_row & has_prev)
                     .select(group, seq, F.explode("__rows").alias("__r"), "__prevs")
                     .select(group, seq, "__r", F.explode("__prevs").alias("__p")), "__r", "__p")

    # Segment starts carry their own row; ends carry the values a successor takes.
    starts = (sides.where(has_row & ~has_prev).select(group, seq, F.explode("__rows").alias("__r"))
              .select(group, seq, "__r", empty_prev.alias("__p"), F.lit(0).alias("__kind")))
    ends = (sides.where(~has_row & has_prev).select(group, F.explode("__prevs").alias("__p"))
            .select(group, F.col(f"__p.{seq}").alias(seq), empty_row.alias("__r"), "__p", F.lit(1).alias("__kind")))
    w = (Window.partitionBy(group).orderBy(F.col(seq).asc_nulls_first(), "__kind")
         .rowsBetween(Window.unboundedPreceding, -1))
    last_end = F.last(F.when(F.col("__kind") == 1, F.col("__p")), ignorenulls=True).over(w)
    bridged = unpack(starts.unionByName(ends)
                     .withColumn("__p", F.when(F.col(seq).isNotNull(), last_end))
                     .where(F.col("__kind") == 0), "__r", "__p")
    return matched.unionByName(bridged).select(*df.columns, *prev_names)
