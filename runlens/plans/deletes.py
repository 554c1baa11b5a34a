"""Deleting rows of any table together with everything that depends on them.

Parquet knows no references, so the declared ones (``runlens.schema``) are followed
here, table by table from parents to children: a row whose reference names a deleted
row falls too, or loses that reference where it is declared so.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.schema import LINK_TARGETS, TABLES

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Dependency:
    """Columns of ``child`` that name rows of ``parent``; for user links, those of one link type."""

    child: str
    columns: tuple[str, ...]
    parent: str
    clears: bool = False
    link_type: str | None = None

    def naming(self, keys: DataFrame) -> DataFrame:
        """Parent keys as the child's columns hold them."""
        if self.link_type:
            keys = keys.select(F.lit(self.link_type), *keys.columns)
        return keys.toDF(*self.columns)


DEPENDENCIES = [Dependency(t.name, ref.columns, ref.parent, ref.clears) for t in TABLES.values() for ref in t.references] + [
    Dependency("user_link", ("link_type", "target_id"), parent, link_type=kind) for kind, parent in LINK_TARGETS.items()]


def affected_tables(requested: Iterable[str]) -> list[str]:
    """The tables that can change when rows of the requested ones are deleted, parents first."""
    falling = set(requested)
    for name in TABLES:
        if any(d.child == name and d.parent in falling and not d.clears for d in DEPENDENCIES):
            falling.add(name)
    cleared = {d.child for d in DEPENDENCIES if d.clears and d.parent in falling}
    return [name for name in TABLES if name in falling | cleared]


def delete_rows(t: Tables, requests: Mapping[str, DataFrame], out: str, tables: Iterable[str] | None = None) -> DataFrame:
    """Deletes the requested rows and all that depend on them, and writes the tables' new state below ``out``.

    ``requests`` holds, by table, the keys of rows to delete; keys of rows that don't exist are
    ignored. Every copy of a deleted row goes. Text is matched exactly, and rows whose reference never
    named a row stay. By default the tables that the requests can affect are written, or those in ``tables``, which
    must include them. The deleted keys are kept in ``<out>/_deleted/<table>``.

    Returns one row per written table: rows_before, rows_deleted and rows_after (repeats counted), and
    refs_cleared, the remaining rows that lost a reference.
    """
    affected = affected_tables(requests)
    written = affected if tables is None else [name for name in TABLES if name in set(tables)]
    if not set(affected) <= set(written):
        raise ValueError(f"the requests also affect {sorted(set(affected) - set(written))}")
    deleted: dict[str, DataFrame] = {}
    counts = []
    for name in written:
        table, rows, spark = TABLES[name], t[name], t[name].sparkSession
        mine = [d for d in DEPENDENCIES if d.child == name and d.parent in deleted]
        falls: dict[tuple[str, ...], list[DataFrame]] = {}
        for d in mine:
            if not d.clears:
                falls.setdefault(d.columns, []).append(d.naming(deleted[d.parent]))
        if name in requests:
            falls.setdefault(table.key, []).append(requests[name].select(*table.key))
        doomed = {columns: reduce(DataFrame.unionByName, keys).distinct() for columns, keys in falls.items()}
        if doomed and any(d.parent == name for d in DEPENDENCIES):
            hit = [rows.join(keys, list(columns), "left_semi").select(*table.key) for columns, keys in doomed.items()]
            reduce(DataFrame.unionByName, hit).distinct().write.parquet(f"{out}/_deleted/{name}")
            deleted[name] = spark.read.schema(hit[0].schema).parquet(f"{out}/_deleted/{name}")
        left = rows
        for columns, keys in doomed.items():
            left = left.join(keys, list(columns), "left_anti")
        lost = F.lit(False)
        # A table that refers to itself has its own deleted keys by now.
        for k, d in enumerate(d for d in DEPENDENCIES if d.child == name and d.clears and d.parent in deleted):
            gone = d.naming(deleted[d.parent]).toDF(*[f"__{k}_{c}" for c in d.columns])
            left = left.join(gone, [F.col(c) == F.col(f"__{k}_{c}") for c in d.columns], "left")
            found = F.col(gone.columns[0]).isNotNull()
            left = left.withColumns({f"__lost_{k}": found, **{c: F.when(~found, F.col(c)) for c in d.columns}})
            lost = lost | F.col(f"__lost_{k}")
        left.select(*table.columns).write.parquet(f"{out}/{name}")
        after = spark.read.schema(table.schema).parquet(f"{out}/{name}")
        sides = [rows.select(F.lit(0).alias("side")), after.select(F.lit(1).alias("side"))]
        if any(d.child == name and d.clears and d.parent in deleted for d in DEPENDENCIES):
            sides.append(left.where(lost).select(F.lit(2).alias("side")))
        n = lambda k: F.count_if(F.col("side") == k)
        counts.append(reduce(DataFrame.unionByName, sides).agg(
            n(0).alias("rows_before"), (n(0) - n(1)).alias("rows_deleted"), n(1).alias("rows_after"), n(2).alias("refs_cleared"))
            .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)
