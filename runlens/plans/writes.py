"""Write paths: typed loads, deduplicated copies, validated appends, merges,
the partitioned metric store, report refreshes and the CSV export.

Parquet enforces no keys or references, so the store's write rules run here
as set-based jobs. Every function writes through Spark to folders it is
given and returns a DataFrame read back from what it wrote, so a caller
never recomputes the whole lineage to inspect the result.
"""

from __future__ import annotations

import uuid
from collections import ChainMap
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.functions.text import is_uuid
from runlens.plans import facts, integrity, reports
from runlens.plans.loading import stored_or_empty
from runlens.schema import RUN_STATUSES, TABLES
from runlens.sources.tables import check_columns, table_path, typed_scan

Tables = Mapping[str, DataFrame]


def _tagged(frames: list[DataFrame]) -> DataFrame:
    """One narrow union of several inputs, tagged by position, for counting them in one job."""
    return _union([f.select(F.lit(i).alias("__side")) for i, f in enumerate(frames)])


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Loading and deduplication --------------------------------------------------

def load_typed_tables(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Reads every table under its declared schema and writes typed copies.

    Fails when a declared column is missing or stored as another type. Rows
    are kept as they are. Returns one row per table: rows read and declared
    column count.
    """
    frames = []
    for name, table in TABLES.items():
        check_columns(spark, table_path(base, name), name)
        target = f"{out}/{name}"
        typed_scan(spark, base, name).write.mode("errorifexists").parquet(target)
        frames.append(spark.read.schema(table.schema).parquet(target)
                      .agg(F.count(F.lit(1)).alias("rows_read"))
                      .select(F.lit(name).alias("table_name"), "rows_read",
                              F.lit(len(table.columns)).cast("int").alias("column_count")))
    return _union(frames)


def dedupe_raw_rows(t: Tables, out: str) -> DataFrame:
    """Writes one copy of each table with exact re-deliveries collapsed.

    Equality covers every column (NULL equals NULL, lists element by element),
    so rows sharing a key but differing elsewhere all stay.
    """
    frames = []
    for name, table in TABLES.items():
        target = f"{out}/{name}"
        t[name].distinct().write.mode("errorifexists").parquet(target)
        spark = t[name].sparkSession
        written = spark.read.schema(table.schema).parquet(target)
        sides = _tagged([t[name], written])
        frames.append(sides.agg(F.count_if(F.col("__side") == 0).alias("rows_in"),
                                F.count_if(F.col("__side") == 1).alias("rows_out")).select(
            F.lit(name).alias("table_name"), "rows_in", "rows_out",
            (F.col("rows_in") - F.col("rows_out")).alias("removed")))
    return _union(frames)


def write_completed_snapshots(t: Tables, out: str) -> DataFrame:
    """Materialises the completed-snapshot fact table for the reports to reuse."""
    facts.completed_snapshots(t).write.mode("errorifexists").parquet(out)
    return t["evaluation_metric"].sparkSession.read.parquet(out)


def write_integrity_audit(t: Tables, out: str) -> DataFrame:
    """Writes the violations table and a per-rule count summary; returns the violations."""
    spark = t["users"].sparkSession
    integrity.integrity_audit(t).write.mode("errorifexists").parquet(f"{out}/violations")
    violations = spark.read.parquet(f"{out}/violations")
    integrity.violation_summary(violations).write.mode("errorifexists").parquet(f"{out}/summary")
    return violations


# The partitioned metric store -----------------------------------------------

def write_partitioned_metric_store(t: Tables, out: str) -> DataFrame:
    """Distinct snapshots in folders by recorded month (year_month=yyyy-MM).

    A time-range read prunes to its folders. Rewriting replaces the whole store,
    months that are gone included. The rows are balanced over tasks by size, so a
    large month is written by several. Returns rows and runs per month, read back
    from the store.
    """
    spark = t["evaluation_metric"].sparkSession
    em = facts.snapshots(t).withColumn("year_month", F.date_format("recorded_at", "yyyy-MM"))
    (em.hint("rebalance", "year_month").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("year_month").parquet(out))
    stored = spark.read.parquet(out)
    return stored.groupBy("year_month").agg(F.count(F.lit(1)).alias("rows"),
                                            F.count_distinct("run_id").alias("runs"))


# Reports --------------------------------------------------------------------

STANDARD_REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "model_leaderboard": reports.model_leaderboard,
    "version_deltas": reports.version_deltas,
    "dataset_size_performance": reports.dataset_size_performance,
    "user_scorecard": reports.user_scorecard,
    "category_stats": reports.category_stats,
    "deployment_ab": reports.deployment_ab,
    "monthly_activity": reports.monthly_activity,
    "best_per_problem_type": reports.best_per_problem_type,
    "lr_sensitivity": reports.lr_sensitivity,
    "model_lifecycle_summary": reports.model_lifecycle_summary,
}


def refresh_reports(t: Tables, out: str) -> DataFrame:
    """Recomputes the ten standard reports, each replacing its own folder.

    The tables are scanned from the same DataFrames for every report. What
    the reports need of the snapshots is computed in one pass over them and
    written once per run (small) under ``_run_summaries``, where the reports
    read it. A folder is only
    complete when Spark's commit wrote its _SUCCESS marker, so a rerun after
    a failure rewrites whole outputs. Returns the row count written per report.
    """
    spark = t["users"].sparkSession
    summaries = f"{out}/_run_summaries"
    facts.run_summaries(t).write.mode("overwrite").parquet(summaries)
    shared = ChainMap({facts.RUN_SUMMARIES: spark.read.parquet(summaries)}, t)
    frames = []
    for name, build in STANDARD_REPORTS.items():
        target = f"{out}/{name}"
        build(shared).write.mode("overwrite").parquet(target)
        frames.append(spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("report_name"), "rows"))
    return _union(frames)


CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "NULL", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _csv_field(name: str, kind: T.DataType) -> Column:
    """A value as it stands in the file: text quoted, everything else and NULL bare."""
    c = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        shown = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    elif isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        shown = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    else:
        shown = c.cast("string")
    return F.coalesce(shown, F.lit("NULL"))


def export_csv(df: DataFrame, out: str) -> DataFrame:
    """Writes a report as one CSV folder and reads it back with every column as text.

    A header line per file; NULL as the bare word NULL; text in double quotes with
    inner quotes doubled, so blanks around a name, commas and JSON survive;
    decimals with their full scale; timestamps as 'yyyy-MM-dd HH:mm:ss'.
    Spark's CSV writer would quote the NULL marker along with the text, so the lines
    are put together here and written as text. An empty report is a header alone.
    """
    spark = df.sparkSession
    header = ",".join('"' + c.replace('"', '""') + '"' for c in df.columns)
    line = F.concat_ws(",", *[_csv_field(f.name, f.dataType) for f in df.schema.fields])
    # Row ids count from zero in the lower 33 bits of each task, and each task writes one file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    df.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value")).write.mode("errorifexists").text(out)
    if spark.read.text(out).isEmpty():
        spark.range(1).select(F.lit(header).alias("value")).write.mode("append").text(out)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in df.columns])
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(out)


# Validated appends -----------------------------------------------------------

RUN_REQUIRED = ("status", "created_at", "start_time", "model_id", "version_no")
RUN_ID_COLUMNS = ("run_id", "user_id", "model_id")


def check_run_batch(batch: DataFrame, existing: DataFrame, users: DataFrame,
                    versions: DataFrame) -> DataFrame:
    """Every batch row with the sorted list of rules it fails (empty if none).

    Rules: not_null:<column>, enum:status, run_end_after_start, uuid:<column>,
    fk:user_id, fk:model_id,version_no, exists (the run_id is already
    stored) and duplicate_key (two or more batch rows hold the run_id).
    """
    b = batch.withColumn("__row", F.monotonically_increasing_id())
    known_users = users.select(F.col("user_id").alias("__u")).distinct()
    known_versions = versions.select(F.col("model_id").alias("__m"), F.col("version_no").alias("__v")).distinct()
    stored = existing.select(F.col("run_id").alias("__r")).distinct()
    key_counts = batch.groupBy("run_id").agg(F.count(F.lit(1)).alias("__copies"))
    j = (b.join(known_users, b["user_id"] == known_users["__u"], "left")
         .join(known_versions, (b["model_id"] == known_versions["__m"]) & (b["version_no"] == known_versions["__v"]),
               "left")
         .join(stored, b["run_id"] == stored["__r"], "left")
         .join(key_counts, b["run_id"].eqNullSafe(key_counts["run_id"]), "left")
         .drop(key_counts["run_id"]))
    checks: list[tuple[str, Column]] = [(f"not_null:{c}", F.col(c).isNull()) for c in RUN_REQUIRED]
    checks += [
        ("enum:status", F.col("status").isNotNull() & ~F.col("status").isin(*RUN_STATUSES)),
        ("run_end_after_start", F.col("end_time") < F.col("start_time")),
    ]
    checks += [(f"uuid:{c}", F.col(c).isNotNull() & ~is_uuid(c)) for c in RUN_ID_COLUMNS]
    checks += [
        ("fk:user_id", F.col("user_id").isNotNull() & F.col("__u").isNull()),
        ("fk:model_id,version_no", F.col("model_id").isNotNull() & F.col("version_no").isNotNull()
         & F.col("__m").isNull()),
        ("exists", F.col("__r").isNotNull()),
        ("duplicate_key", F.col("__copies") > 1),
    ]
    failed = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r)) for r, c in checks]),
                      lambda x: x.isNotNull())
    return j.select(*batch.columns, F.array_sort(F.array_distinct(failed)).alias("reasons"))


def _per_run_id(checked: DataFrame) -> DataFrame:
    return checked.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons"))


def validate_run_batch(batch: DataFrame, existing: DataFrame, users: DataFrame, versions: DataFrame,
                       table_out: str, quarantine_out: str | None = None,
                       all_or_nothing: bool = True) -> DataFrame:
    """Checks a batch of new runs and appends it to the run table at ``table_out``.

    With ``all_or_nothing`` (default) the whole batch is appended only when
    no row fails, as one transaction would; otherwise accepted run_ids are
    appended and the rows of rejected ones go to ``quarantine_out`` with
    their reasons. Returns one row per batch run_id: rows, reasons, accepted.
    """
    if quarantine_out is None and not all_or_nothing:
        raise ValueError("quarantine_out is required when rows may be rejected individually")
    spark = batch.sparkSession
    checked_path = f"{table_out}.__checked-{uuid.uuid4().hex}"
    check_run_batch(batch, existing, users, versions).write.mode("errorifexists").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    verdicts = _per_run_id(checked)
    run_cols = TABLES["training_run"].columns
    if all_or_nothing:
        clean = checked.where(F.size("reasons") > 0).limit(1).count() == 0
        if clean:
            checked.select(*run_cols).write.mode("append").parquet(table_out)
        return verdicts.select("run_id", "rows", "reasons", F.lit(clean).alias("accepted"))
    verdicts = verdicts.withColumn("accepted", F.size("reasons") == 0)
    rejected_ids = verdicts.where(~F.col("accepted")).select("run_id")
    good = checked.join(rejected_ids, checked["run_id"].eqNullSafe(rejected_ids["run_id"]), "left_anti")
    good.select(*run_cols).write.mode("append").parquet(table_out)
    failed = verdicts.where(~F.col("accepted")).select(F.col("run_id").alias("__id"), F.col("reasons").alias("run_reasons"))
    bad = (checked.join(failed, F.col("run_id").eqNullSafe(F.col("__id")))
           .select(*run_cols, F.col("run_reasons").alias("reasons")))
    bad.write.mode("append").parquet(quarantine_out)
    return verdicts


SCORE_COLUMNS = ("recall", "accuracy", "precision_score", "f1_score")


def append_metric_batch(batch: DataFrame, table_path_: str, runs: DataFrame,
                        quarantine_out: str) -> DataFrame:
    """Idempotent append of new evaluation snapshots to the metric table at ``table_path_``.

    Rows equal to a stored row are dropped; rows failing a rule (NULL
    column, score outside [0, 1], negative loss, unknown run) are
    quarantined with their reasons; the rest are appended. Running the same
    batch again adds nothing to either, because its rows are then there.
    """
    spark = batch.sparkSession
    schema = TABLES["evaluation_metric"].schema
    cols = schema.fieldNames()
    stored = spark.read.schema(schema).parquet(table_path_)
    b = batch.select(*cols).distinct()
    # Only stored snapshots of the batch's runs can repeat a row of it.
    ids = b.select(F.col("run_id").alias("__id")).distinct()
    seen = stored.join(ids, F.col("run_id").eqNullSafe(F.col("__id")), "left_semi").select(*[F.col(c).alias(f"__s_{c}") for c in cols]).distinct().withColumn("__rep", F.lit(True))
    flagged = b.join(seen, [b[c].eqNullSafe(seen[f"__s_{c}"]) for c in cols], "left").select(
        *[b[c] for c in cols], F.coalesce(F.col("__rep"), F.lit(False)).alias("__rep"))
    known = runs.select(F.col("run_id").alias("__run")).distinct()
    j = flagged.join(known, flagged["run_id"] == known["__run"], "left")
    checks = [(f"not_null:{c}", F.col(c).isNull()) for c in cols]
    checks += [(f"range:{c}", (F.col(c) < 0) | (F.col(c) > 1)) for c in SCORE_COLUMNS]
    checks += [("range:validation_loss", F.col("validation_loss") < 0),
               ("fk:run_id", F.col("run_id").isNotNull() & F.col("__run").isNull())]
    failed = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r)) for r, c in checks]),
                      lambda x: x.isNotNull())
    outcome_path = f"{quarantine_out}.__outcome-{uuid.uuid4().hex}"
    (j.select(*cols, F.array_sort(failed).alias("reasons"), "__rep")
     .select(*cols, "reasons",
             F.when(F.col("__rep"), "dropped_repeat").when(F.size("reasons") > 0, "rejected")
             .otherwise("appended").alias("outcome"))
     .write.mode("errorifexists").parquet(outcome_path))
    outcome = spark.read.parquet(outcome_path)
    outcome.where(F.col("outcome") == "appended").select(*cols).write.mode("append").parquet(table_path_)
    rejected = outcome.where(F.col("outcome") == "rejected").select(*cols, "reasons")
    rejected.subtract(stored_or_empty(spark, quarantine_out, rejected.schema)).write.mode("append").parquet(quarantine_out)
    return outcome.select("run_id", "snapshot_id", "outcome", "reasons")


# Merges -----------------------------------------------------------------------

def merge_runs(stored: DataFrame, delivered: DataFrame, out: str) -> DataFrame:
    """Writes the run table with a delivery merged in, and returns it with what changed.

    A delivered run replaces the stored one in every column. ``change`` is
    inserted, updated or kept. Repeats and order within the delivery do not
    matter: of different rows for one run the greatest stays. Stored rows only meet the
    delivered ids, which Spark sends to them where the delivery is small.
    """
    columns = TABLES["training_run"].columns
    latest = delivered.groupBy("run_id").agg(F.max(F.struct(*columns)).alias("row")).select("row.*")
    ids = latest.select("run_id")
    known = stored.join(ids, "run_id", "left_semi").select("run_id", F.lit("updated").alias("change")).distinct()
    merged = latest.join(known, "run_id", "left").fillna("inserted", ["change"])
    kept = stored.join(ids, "run_id", "left_anti").select(*columns, F.lit("kept").alias("change"))
    merged.select(*columns, "change").unionByName(kept).write.parquet(out)
    return delivered.sparkSession.read.parquet(out)
