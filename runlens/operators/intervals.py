"""Joining moments with the intervals that hold them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bucket(time: Column, days: int) -> Column:
    return F.floor(F.unix_date(time.cast("date")) / days).cast("int")


def join_covering(moments: DataFrame, at: str, intervals: DataFrame, start: str, end: str, keys: Sequence[str], days: int) -> DataFrame:
    """Each moment with every interval of equal ``keys`` that holds it: start included, end not; NULL end for good.

    Time is cut into buckets of ``days``, and rows meet by keys and bucket, so a key with many moments
    and intervals is spread over its buckets instead of comparing all with all. An interval has one row for each bucket that it
    touches, up to the last moment there is.
    """
    last = moments.agg(F.max(_bucket(F.col(at), days))).scalar()
    from_, to = _bucket(F.col(start), days), F.least(_bucket(F.col(end), days), last)  # least() skips NULL
    cut = intervals.where(F.col(end).isNull() | (F.col(end) > F.col(start))).where(from_ <= last).withColumn(
        "__bucket", F.explode(F.sequence(from_, to)))
    return (moments.withColumn("__bucket", _bucket(F.col(at), days)).join(cut, [*keys, "__bucket"])
            .where((F.col(at) >= F.col(start)) & (F.col(end).isNull() | (F.col(at) < F.col(end)))).drop("__bucket"))
