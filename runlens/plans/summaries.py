"""Small monthly summaries that answer questions about any span of months.

Distinct users and F1 percentiles don't add up over months, but their sketches merge. A
summary is written once per month; a span's figures then come from its months' summaries,
however many runs and snapshots they stand for.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.text import month_label
from runlens.plans import facts

Tables = Mapping[str, DataFrame]

#: Base-2 logarithm of the user sketch's registers: a standard error of about 0.6%.
USER_SKETCH = 15
#: Size of the F1 sketch: ranks are off by less than 0.3% of the snapshots in 99 cases of 100.
F1_SKETCH = 2000
SUMMARY = "struct<last_month:string,runs:bigint,users:binary,snapshots:bigint,f1:binary>"


def write_month_summaries(t: Tables, out: str) -> DataFrame:
    """One row per month in which runs started: counts, and sketches of its users and completed F1 scores."""
    runs = facts.runs(t, "status", "start_time", "user_id").select(
        "run_id", "status", "user_id", month_label("start_time").alias("year_month")).where("year_month IS NOT NULL")
    by_runs = runs.groupBy("year_month").agg(F.count(F.lit(1)).alias("runs"), F.hll_sketch_agg("user_id", USER_SKETCH).alias("users"))
    completed = runs.where(F.col("status") == facts.COMPLETED).select("run_id", "year_month")
    by_snapshots = facts.snapshots(t, "f1_score").join(completed, "run_id").groupBy("year_month").agg(
        F.count(F.lit(1)).alias("snapshots"), F.kll_sketch_agg_double(F.col("f1_score").cast("double"), F.lit(F1_SKETCH)).alias("f1"))
    by_runs.join(by_snapshots, "year_month", "left").fillna(0, ["snapshots"]).write.parquet(out)
    return by_runs.sparkSession.read.parquet(out)


def month_span_figures(summaries: DataFrame) -> DataFrame:
    """Runs, users, snapshots and F1 percentiles of every span between two months that have runs.

    Reads the monthly summaries only. Runs and snapshots are exact; users and percentiles
    keep within the sketches' errors, and percentiles are scores that occur. A user who is active
    in several months counts once. Each span is its predecessor merged with one more month.
    """
    months = Window.orderBy("year_month").rowsBetween(Window.currentRow, Window.unboundedFollowing)  # one row a month

    def longer(spans: Column, month: Column) -> Column:
        span = F.try_element_at(spans, F.lit(-1))
        merged = lambda merge, name: F.coalesce(merge(span[name], month[name]), span[name], month[name])
        return F.concat(spans, F.array(F.struct(
            month["year_month"].alias("last_month"), (F.coalesce(span["runs"], F.lit(0)) + month["runs"]).alias("runs"),
            merged(F.hll_union, "users").alias("users"), (F.coalesce(span["snapshots"], F.lit(0)) + month["snapshots"]).alias("snapshots"),
            merged(F.kll_sketch_merge_double, "f1").alias("f1"))))

    following = F.collect_list(F.struct("year_month", "runs", "users", "snapshots", "f1")).over(months)
    spans = summaries.select(F.col("year_month").alias("first_month"), following.alias("months")).select(
        "first_month", F.explode(F.aggregate("months", F.array().cast(f"array<{SUMMARY}>"), longer)).alias("span")).select("first_month", "span.*")
    percentile = lambda share: F.kll_sketch_get_quantile_double("f1", F.lit(share))
    return spans.select("first_month", "last_month", "runs", F.hll_sketch_estimate("users").cast("double").alias("approx_users"), "snapshots",
                        percentile(0.5).alias("approx_p50_f1"), percentile(0.9).alias("approx_p90_f1"))
