"""Ranks of rows by integer keys, from a radix sort spread over all tasks.

The keys are cut into digits. From the least significant digit to the most, each
pass counts the rows of every digit in every block, turns the counts into offsets
by prefix sums, and moves each row to its digit's offset plus its place among the
block's rows of that digit. Rows of one digit keep their order, so after the last
pass a row's position is its rank. No task holds more than one block of rows, or the
counts of one digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 16
#: Positions that form one block.
BLOCK = 1 << 20
_SIGN = -(1 << 63)


def _digits(rows: DataFrame, keys: list[str]) -> list[Column]:
    """The digits in which the rows differ, least significant first; one at least."""
    span = rows.agg(*[f(k).alias(f"{k}_{i}") for k in keys for i, f in enumerate((F.min, F.max))]).first()
    out = []
    for key in reversed(keys):
        low, high = span[f"{key}_0"], span[f"{key}_1"]
        # With the sign bit flipped, negative numbers come first; above its highest differing bit all rows agree.
        bits = 0 if low is None else ((low ^ high) & (1 << 64) - 1).bit_length()
        flipped = F.col(key).bitwiseXOR(F.lit(_SIGN))
        out += [F.shiftrightunsigned(flipped, at).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)) for at in range(0, bits, DIGIT_BITS)]
    return out or [F.lit(0).cast("long")]


def with_rank(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Adds ``name``: 1, 2, 3 ... by the keys, ascending, the most significant first.

    ``rows`` must read written files, so that a repeated task sees the same rows in the same
    order. Keys are bigint without NULLs. Rows that agree in all keys get different ranks, in any
    order. An empty table stays empty. Needs the session's checkpoint folder.
    """
    state = rows.withColumn("__at", F.monotonically_increasing_id())
    block = F.shiftright("__at", 33)  # the task that read the row
    for digit in _digits(rows, keys):
        dealt = state.withColumns({"__digit": digit, "__block": block})
        counts = dealt.groupBy("__digit", "__block").agg(F.count(F.lit(1)).alias("__n"))
        earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
        before = lambda w: F.coalesce(F.sum("__n").over(earlier(w)), F.lit(0))
        smaller = counts.groupBy("__digit").agg(F.sum("__n").alias("__n")).select(
            "__digit", before(Window.orderBy("__digit")).alias("__smaller"))
        offsets = counts.withColumn("__before", before(Window.partitionBy("__digit").orderBy("__block"))).join(smaller, "__digit").select(
            "__digit", "__block", (F.col("__smaller") + F.col("__before")).alias("__offset"))
        place = F.row_number().over(Window.partitionBy("__digit", "__block").orderBy("__at")) - 1
        state = (dealt.withColumn("__place", place).join(offsets, ["__digit", "__block"])
                 .select(*rows.columns, (F.col("__offset") + F.col("__place")).alias("__at")).checkpoint())
        block = F.floor(F.col("__at") / BLOCK)
    return state.select(*rows.columns, (F.col("__at") + 1).alias(name))
