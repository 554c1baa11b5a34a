"""Bringing new rows into the store: defaults for omitted columns, and validated loads.

Both work for every table from its declaration in ``runlens.schema``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from runlens.functions.text import row_key
from runlens.operators.graph import follow_chains
from runlens.plans.integrity import UNIQUE_COLUMNS, row_checks
from runlens.schema import LINK_TARGETS, TABLES, Reference, Table
from runlens.session import new_output_dir

Tables = Mapping[str, DataFrame]


# Defaults ---------------------------------------------------------------------

def fill_defaults(name: str, batch: DataFrame, stored: DataFrame, out: str, now: dt.datetime | None = None) -> DataFrame:
    """Writes new rows of a table with the defaulted columns that ``batch`` omits.

    Ids are fresh random (version 4) UUIDs, load times are ``now`` (UTC, by default the
    clock), flags are false. All other columns are copied, NULLs included. The rows are
    written once, so the generated values are fixed. Fails if a new id is in ``stored``.
    """
    table, spark = TABLES[name], batch.sparkSession
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    defaults = {c: F.lit(now.isoformat(" ")).cast("timestamp_ntz") for c in table.load_times}
    defaults |= {c: F.lit(False) for c in table.false_flags}
    if table.new_id:
        defaults[table.new_id] = F.expr("uuid()")
    given = set(batch.columns)
    batch.select(*[F.col(c) if c in given else defaults[c].alias(c) for c in table.columns]).write.parquet(out)
    filled = spark.read.schema(table.schema).parquet(out)
    if table.new_id and table.new_id not in given and not filled.join(stored, table.new_id, "left_semi").isEmpty():
        raise RuntimeError(f"a generated {table.new_id} is already in {name}")
    return filled


def fill_all_defaults(batches: Tables, stored: Tables, out: str) -> DataFrame:
    """Fills and writes one batch per table, all with the same load time.

    Returns, for every column that a batch omits, its rows and the number of different values.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    counts = []
    for name, batch in batches.items():
        filled = fill_defaults(name, batch, stored[name], f"{out}/{name}", now)
        counts += [filled.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(c).alias("distinct_values"))
                   .select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "rows", "distinct_values")
                   for c in TABLES[name].columns if c not in batch.columns]
    return reduce(DataFrame.unionByName, counts)


# Validated loads --------------------------------------------------------------

def stored_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, made empty if there is none yet."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


#: Rows of a numbered sequence are gathered by blocks of so many numbers, which spreads a long one over many tasks.
BLOCK = 1024


def _written(rows: DataFrame, path: str) -> DataFrame:
    """The rows, written and read back: computed once, and joined by their real size."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _looked_up(rows: DataFrame, columns: list[Column], bad: DataFrame) -> tuple[DataFrame, Column]:
    """Looks ``columns`` up in the distinct rows of ``bad``, which hold no NULL; the condition is true where they are found."""
    names = [f"__{len(rows.columns)}_{i}" for i in range(len(columns))]
    return rows.join(bad.toDF(*names), [c == F.col(n) for c, n in zip(columns, names)], "left"), F.col(names[0]).isNotNull()


def _orphans(rows: DataFrame, columns: tuple[str, ...], parents: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The distinct values of ``columns``, none of them NULL, that ``parents`` lacks; with the values of ``also`` beside them."""
    named = rows.select(*columns, *also).dropna(subset=list(columns)).distinct()
    return named.join(parents.toDF(*columns), list(columns), "left_anti").select(*columns, *also)


def _marked(rows: DataFrame, table: Table, accepted: Tables, stored: DataFrame, scratch: str) -> tuple[DataFrame, list[str]]:
    """The table's distinct rows with ``__key``, ``__known`` (its key is in ``stored``) and ``__failed``, one bit
    per rule that any row of the key breaks, and the rules' names.

    Whole rows are shuffled once, by the first column of the key and the block of a numbered one, and
    leave ordered by key. What they refer to in vain, or share, is found from those columns alone beforehand.
    The stored keys travel along as rows without other values, so a repeated load shuffles no row again.
    """
    rows, checks = rows.select(*table.columns), row_checks(table)
    blocks = {f"__block_{c}": F.coalesce(F.floor(F.col(c) / BLOCK), F.lit(0)) for c in table.key if table.schema[c].dataType == LongType()}
    rows = rows.withColumns(blocks) if blocks else rows
    place = (table.key[0], *blocks)
    found: list[tuple[str, list[Column], DataFrame]] = []
    for name, column in UNIQUE_COLUMNS:
        if name == table.name:
            held = rows.where(F.col(column).isNotNull()).select(column, row_key(*table.key).alias("k"))
            shared = held.groupBy(column).agg(F.min("k").alias("first"), F.max("k").alias("last")).where("first != last").select(column)
            found.append((f"unique:{column}", [F.col(column)], shared))
    for ref in table.references:
        if ref.parent != table.name:
            also = tuple(blocks) if ref.columns == table.key[:1] else ()
            orphans = _orphans(rows, ref.columns, accepted[ref.parent].select(*ref.parent_columns), also)
            found.append((ref.rule, [F.col(c) for c in (*ref.columns, *also)], orphans))
    if table.name == "user_link":
        targets = reduce(DataFrame.unionByName, [
            accepted[parent].select(F.lit(kind).alias("link_type"), F.col(TABLES[parent].key[0]).alias("target_id"))
            for kind, parent in LINK_TARGETS.items()])
        kind = F.coalesce("link_type", F.lit(""))
        found.append(("fk:target_id", [kind, F.col("target_id")],
                      _orphans(rows.withColumn("link_type", kind), ("link_type", "target_id"), targets)))
    found = [(rule, columns, _written(bad, f"{scratch}/{k}")) for k, (rule, columns, bad) in enumerate(found)]
    others = F.struct(*[c for c in table.columns if c not in table.key])
    keys = stored.select(*table.key).withColumns(blocks).select(
        *table.key, *blocks, F.lit(None).cast(rows.select(others.alias("o")).schema["o"].dataType).alias("__others"), F.lit(True).alias("__known"))
    rows = (rows.select(*table.key, *blocks, others.alias("__others"), F.lit(False).alias("__known")).unionByName(keys)
            .repartition(*place).distinct().select(*table.key, *blocks, "__others.*", "__known"))
    for rule, columns, bad in found:
        rows, hit = _looked_up(rows, columns, bad)
        checks.append((rule, hit))
    bits = [F.when(bad, F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, (_, bad) in enumerate(checks)]
    same = Window.partitionBy(*place, "__key")
    both = F.when(F.count_if(~F.col("__known")).over(same) > 1, F.lit(1 << len(checks))).otherwise(F.lit(0)).cast("long")
    failed = F.when(~F.col("__known"), reduce(Column.bitwiseOR, bits))
    marked = (rows.select(*table.columns, *blocks, "__known", row_key(*table.key).alias("__key"), failed.alias("__failed"))
              .select(*table.columns, "__key", F.col("__known").alias("__stored"), F.bool_or("__known").over(same).alias("__known"),
                      F.bit_or("__failed").over(same).bitwiseOR(both).alias("__failed"))
              .where("NOT __stored").drop("__stored"))
    return _written(marked.drop("__key"), f"{scratch}/marked").withColumn("__key", row_key(*table.key)), [rule for rule, _ in checks] + ["conflicting_rows"]


def _without_lost_chains(marked: DataFrame, table: Table, ref: Reference, bit: int, scratch: str) -> DataFrame:
    """Marks the rows of a table that refer to a rejected or missing row of the same table, directly or through others."""
    own, named = ref.parent_columns[0], ref.columns[0]
    ends = follow_chains(marked.where("__failed = 0"), own, named)
    lost = _written(_orphans(marked, ref.columns, ends.where("ended != 'missing'").select(own)), f"{scratch}/lost")
    rows, orphan = _looked_up(marked, [F.col(named)], lost)
    failed = F.col("__failed").bitwiseOR(F.when(orphan, F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    rows = rows.select(*table.columns, "__key", "__known", F.bit_or(failed).over(Window.partitionBy("__key")).alias("__failed"))
    return _written(rows, f"{scratch}/chained")


def load_validated(t: Tables, store: str, quarantine: str) -> DataFrame:
    """Loads the rows of every table that keep all declared rules, and quarantines the rest.

    Tables are loaded parents first, and a reference must name a row that the store
    accepted, so a rejected row takes those that depend on it along. Where a table refers
    to itself, chains that end at a rejected or missing row are rejected whole, and rings
    stay. Rows whose key is stored already are not added again, nor are quarantined rows.
    Exact repeats count once. Returns table_name, row_key and the sorted reasons of every
    rejected key. Needs the session's checkpoint folder.
    """
    accepted: dict[str, DataFrame] = {}
    rejected = []
    checks = new_output_dir(t["users"].sparkSession, "load_checks")
    for name, table in TABLES.items():
        spark, scratch = t[name].sparkSession, f"{checks}/{name}"
        stored = stored_or_empty(spark, f"{store}/{name}", table.schema)
        marked, rules = _marked(t[name], table, accepted, stored, scratch)
        for ref in table.references:
            if ref.parent == name:
                marked = _without_lost_chains(marked, table, ref, len(rules), scratch)
                rules.append(ref.rule)
        reasons = lambda failed: F.array_sort(F.filter(F.array(*[F.when(F.getbit(failed, F.lit(k)) == 1, rule) for k, rule in enumerate(rules)]),
                                                       lambda r: r.isNotNull()))
        marked.where("__failed = 0 AND NOT __known").select(*table.columns).write.mode("append").parquet(f"{store}/{name}")
        failures = marked.where("__failed != 0")
        bad = failures.select(*table.columns, reasons(F.col("__failed")).alias("reasons"))
        bad.subtract(stored_or_empty(spark, f"{quarantine}/{name}", bad.schema)).write.mode("append").parquet(f"{quarantine}/{name}")
        accepted[name] = spark.read.schema(table.schema).parquet(f"{store}/{name}")
        rejected.append(failures.groupBy("__key").agg(F.bit_or("__failed").alias("__all")).select(
            F.lit(name).alias("table_name"), F.col("__key").alias("row_key"), reasons(F.col("__all")).alias("reasons")))
    return reduce(DataFrame.unionByName, rejected)
