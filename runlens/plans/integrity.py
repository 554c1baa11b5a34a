"""Integrity audits over whole tables.

The store's rules (required columns, keys, uniqueness, references, value
lists, ranges, cross-column checks, widths and id shape) are declared once in
``runlens.schema``; each audit turns them into set-based Spark jobs. A row
fails a check only when the check is false: NULL passes, as in SQL.

Every audit scans each table once: all rules of a kind are evaluated as
columns of the same pass and exploded into violation rows, instead of one
scan per rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.text import is_uuid, row_key
from runlens.schema import FILE_TYPES, LINK_ROLES, LINK_TARGETS, TABLES, Table

Tables = Mapping[str, DataFrame]

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]


def _key(table: Table) -> Column:
    return row_key(*table.key)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _flagged(df: DataFrame, table: Table, checks: list[tuple[str, Column]],
             value: dict[str, Column] | None = None) -> DataFrame | None:
    """Rows failing any check, one output row per failed rule.

    ``checks`` pairs a rule name with a condition that is true on failure.
    """
    if not checks:
        return None
    value = value or {}
    hits = F.array(*[
        F.when(cond, F.struct(F.lit(rule).alias("rule"),
                              value.get(rule, F.lit(None).cast("string")).alias("value")))
        for rule, cond in checks
    ])
    return (df.select(_key(table).alias("row_key"), F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("h"))
            .select(F.lit(table.name).alias("table_name"), F.col("h.rule").alias("rule"), "row_key",
                    F.col("h.value").alias("value")))


def _not_null_checks(table: Table) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in table.required]


def audit_not_null(t: Tables) -> DataFrame:
    """Rows where a required column is NULL; rule 'not_null:<column>'."""
    frames = [_flagged(t[table.name], table, _not_null_checks(table)) for table in TABLES.values()]
    return _union(frames).select(*VIOLATION_COLUMNS).distinct()


def audit_primary_key(t: Tables) -> DataFrame:
    """Key values held by more than one row.

    'repeated_row' when all rows holding the key are identical, else
    'conflicting_rows'; with the number of rows and of distinct rows.
    Rows are first counted per distinct row (partial aggregation), then per
    key, so a much-repeated row costs one entry per task.
    """
    frames = []
    for table in TABLES.values():
        df = t[table.name]
        per_row = df.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("__n"))
        per_key = (per_row.groupBy(*table.key)
                   .agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                   .where(F.col("rows") > 1))
        frames.append(per_key.select(
            F.lit(table.name).alias("table_name"),
            F.when(F.col("distinct_rows") > 1, "conflicting_rows").otherwise("repeated_row").alias("rule"),
            _key(table).alias("row_key"), "rows", "distinct_rows"))
    return _union(frames)


# Columns whose values must not be shared by two different keys.
UNIQUE_COLUMNS = (("users", "email"), ("model_artifact", "file_path"))


def audit_unique(t: Tables) -> DataFrame:
    """Rows whose unique column value is also held under another key.

    Values are matched as exact text; NULL never clashes; copies of one row
    do not clash with each other.
    """
    frames = []
    for name, column in UNIQUE_COLUMNS:
        table = TABLES[name]
        pairs = (t[name].where(F.col(column).isNotNull())
                 .select(_key(table).alias("row_key"), F.col(column).alias("value")).distinct())
        clashing = (pairs.groupBy("value").agg(F.count(F.lit(1)).alias("__keys"))
                    .where(F.col("__keys") > 1).select("value"))
        frames.append(pairs.join(clashing, "value", "left_semi").select(
            F.lit(name).alias("table_name"), F.lit(f"unique:{column}").alias("rule"), "row_key", "value"))
    return _union(frames)


def _parent_keys(t: Tables, parent: str, columns: tuple[str, ...], names: list[str]) -> DataFrame:
    return t[parent].select(*[F.col(c).alias(n) for c, n in zip(columns, names)]).distinct()


def audit_foreign_key(t: Tables) -> DataFrame:
    """Child rows whose non-NULL reference names no parent row (exact text).

    A user_link target is looked up in the table its link_type names; an
    off-list link_type is an orphan.
    """
    frames = []
    for table in TABLES.values():
        df = t[table.name]
        for ref in table.references:
            names = [f"__p{i}" for i in range(len(ref.columns))]
            parent = _parent_keys(t, ref.parent, ref.parent_columns, names)
            present = F.col(ref.columns[0]).isNotNull()
            for c in ref.columns[1:]:
                present = present & F.col(c).isNotNull()
            child = df.where(present)
            cond = [child[c] == parent[n] for c, n in zip(ref.columns, names)]
            frames.append(child.join(parent, cond, "left_anti").select(
                F.lit(table.name).alias("table_name"), F.lit(ref.rule).alias("rule"),
                _key(table).alias("row_key")))
    link = TABLES["user_link"]
    targets = _union([
        t[parent].select(F.lit(link_type).alias("__type"), F.col(TABLES[parent].key[0]).alias("__id"))
        for link_type, parent in LINK_TARGETS.items()
    ]).distinct()
    ul = t["user_link"].where(F.col("target_id").isNotNull())
    frames.append(ul.join(targets, (ul["link_type"] == targets["__type"]) & (ul["target_id"] == targets["__id"]),
                          "left_anti")
                  .select(F.lit("user_link").alias("table_name"), F.lit("fk:target_id").alias("rule"),
                          _key(link).alias("row_key")))
    return _union(frames).distinct()


def _not_in(c: Column, values) -> Column:
    return ~c.isin(*values)


def _enum_checks(table: Table) -> tuple[list[tuple[str, Column]], dict[str, Column]]:
    checks = [(f"enum:{c}", F.col(c).isNotNull() & _not_in(F.col(c), vals)) for c, vals in table.enums.items()]
    values = {f"enum:{c}": F.col(c) for c in table.enums}
    if table.name == "user_link":
        allowed = None
        for link_type, roles in LINK_ROLES.items():
            cond = (F.col("link_type") == link_type) & F.col("link_role").isin(*roles)
            allowed = cond if allowed is None else allowed | cond
        checks.append(("enum:link_role", F.col("link_role").isNotNull() & ~F.coalesce(allowed, F.lit(False))))
        values["enum:link_role"] = F.col("link_role")
    return checks, values


def _file_type_violations(t: Tables) -> DataFrame:
    art = TABLES["model_artifact"]
    return (t["model_artifact"]
            .select(_key(art).alias("row_key"), F.explode("file_types").alias("value"))
            .where(F.col("value").isNotNull() & _not_in(F.col("value"), FILE_TYPES))
            .select(F.lit("model_artifact").alias("table_name"), F.lit("enum:file_types").alias("rule"),
                    "row_key", "value"))


def audit_enum(t: Tables) -> DataFrame:
    """Values outside each column's declared list, compared as exact text.

    Every element of model_artifact.file_types is checked; user_link.link_role
    is checked against the roles of its link_type (an off-list link_type has
    no valid role).
    """
    frames = []
    for table in TABLES.values():
        checks, values = _enum_checks(table)
        if checks:
            frames.append(_flagged(t[table.name], table, checks, values))
    frames.append(_file_type_violations(t))
    return _union(frames).select("table_name", "rule", "row_key", "value").distinct()


SCORE_COLUMNS = ("recall", "accuracy", "precision_score", "f1_score")


def _range_checks(table: Table) -> tuple[list[tuple[str, Column]], dict[str, Column]]:
    if table.name == "evaluation_metric":
        checks = [(f"range:{c}", (F.col(c) < 0) | (F.col(c) > 1)) for c in SCORE_COLUMNS]
        checks.append(("range:validation_loss", F.col("validation_loss") < 0))
        return checks, {f"range:{c}": F.col(c).cast("string") for c in (*SCORE_COLUMNS, "validation_loss")}
    if table.name == "model_artifact":
        return ([("range:file_size", F.col("file_size") <= 0)],
                {"range:file_size": F.col("file_size").cast("string")})
    return [], {}


def audit_range(t: Tables) -> DataFrame:
    """Scores outside [0, 1], negative losses and non-positive file sizes,
    with the offending value as plain decimal text."""
    frames = []
    for name in ("evaluation_metric", "model_artifact"):
        checks, values = _range_checks(TABLES[name])
        frames.append(_flagged(t[name], TABLES[name], checks, values))
    return _union(frames).distinct()


def _cross_checks(table: Table) -> list[tuple[str, Column]]:
    if table.name == "training_run":
        return [("run_end_after_start", F.col("end_time") < F.col("start_time"))]
    if table.name == "deployment":
        return [("retired_after_deployed", F.col("retired_at") < F.col("deployed_at")),
                ("no_self_compare", F.col("compared_with") == F.col("deployment_id"))]
    return []


def audit_cross_column(t: Tables) -> DataFrame:
    """Runs ending before they start, deployments retired before deployment,
    and deployments compared with themselves."""
    frames = [_flagged(t[n], TABLES[n], _cross_checks(TABLES[n])) for n in ("training_run", "deployment")]
    return _union(frames).select(*VIOLATION_COLUMNS).distinct()


def _type_checks(table: Table) -> list[tuple[str, Column]]:
    checks = [(f"width:{c}", F.length(c) > w) for c, w in table.widths.items()]
    return checks + [(f"uuid:{c}", ~is_uuid(c)) for c in table.id_columns]


def audit_types(t: Tables) -> DataFrame:
    """Text longer than its declared width (in characters) and ids that are
    not canonical lower-case UUIDs."""
    frames = []
    for table in TABLES.values():
        f = _flagged(t[table.name], table, _type_checks(table))
        if f is not None:
            frames.append(f)
    return _union(frames).select(*VIOLATION_COLUMNS).distinct()


def row_checks(table: Table) -> list[tuple[str, Column]]:
    """Every rule that a row of the table can break by itself, with the condition that it does."""
    checks = (_not_null_checks(table) + _enum_checks(table)[0] + _range_checks(table)[0] + _cross_checks(table)
              + _type_checks(table))
    if table.name == "model_artifact":
        checks.append(("enum:file_types", F.exists("file_types", lambda v: v.isNotNull() & _not_in(v, FILE_TYPES))))
    return checks


def integrity_audit(t: Tables) -> DataFrame:
    """Every row-level violation of every audit, one row per (table, rule, row).

    All row-level rules of a table (required columns, value lists, ranges,
    cross-column checks, widths and id shape) are evaluated in one scan of
    it; keys, uniqueness and references add one set-based job each.
    """
    frames = [_flagged(t[table.name], table, row_checks(table)) for table in TABLES.values()]
    for part in (audit_primary_key(t), audit_unique(t), audit_foreign_key(t)):
        frames.append(part)
    return _union([f.select(*VIOLATION_COLUMNS) for f in frames]).distinct()


def violation_summary(violations: DataFrame) -> DataFrame:
    """Violation counts per table and rule."""
    return violations.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
