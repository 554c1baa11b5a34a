"""Typed scans of the raw tables.

Each table is one Parquet dataset under a base folder, named
``<base>/<table>.parquet``. Reads always use the declared schema, never
inference, so column pruning and filter pushdown reach the scan and a
drifting file fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from runlens.schema import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_columns(spark: SparkSession, path: str, name: str) -> None:
    """Fail when the stored file lacks a declared column or stores another type.

    Only the Parquet footers are read for this check.
    """
    declared = TABLES[name].schema
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for f in declared.fields:
        if f.name not in stored:
            raise ValueError(f"{name}: declared column {f.name} is missing in {path}")
        if stored[f.name] != f.dataType:
            raise ValueError(
                f"{name}.{f.name}: stored as {stored[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )


def typed_scan(spark: SparkSession, base: str, name: str, strict: bool = False) -> DataFrame:
    """Read one table under its declared schema."""
    path = table_path(base, name)
    if strict:
        check_columns(spark, path, name)
    return spark.read.schema(TABLES[name].schema).parquet(path)


class StoredTables(dict):
    """Typed scans of a folder's tables, each opened when it is first asked for."""

    def __init__(self, spark: SparkSession, base: str):
        super().__init__()
        self._spark, self._base = spark, base

    def __missing__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        self[name] = typed_scan(self._spark, self._base, name)
        return self[name]


def load_tables(spark: SparkSession, base: str) -> StoredTables:
    """The declared tables in ``base``; those that a job never uses may be absent."""
    return StoredTables(spark, base)


def distinct_rows(tables: Mapping[str, DataFrame], name: str,
                  columns: Iterable[str] | None = None) -> DataFrame:
    """The table with exact re-deliveries collapsed to one row.

    Only tables declared as possibly repeating pay for the shuffle; the
    others already hold each row once. Where rows that agree on the key are
    whole copies, ``columns`` narrows the rows to the key plus those columns
    before deduplicating, which gives the same rows while letting the scan
    read only what is used.
    """
    table = TABLES[name]
    df = tables[name]
    if columns is not None:
        wanted = list(dict.fromkeys([*table.key, *columns]))
        if not table.may_repeat or table.key_names_copies:
            df = df.select(*wanted)
    return df.distinct() if table.may_repeat else df
