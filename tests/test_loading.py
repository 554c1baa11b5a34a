"""Validated loads against plain Python over the same tables, and defaults. Faulty rows are made up for the tests."""

from builders import deployment, model, run, snap, tables, uid, version
from runlens.plans import integrity, loading
from runlens.schema import LINK_TARGETS, TABLES
from runlens.sources.tables import load_tables


def plain_rejections(t):
    """Reasons per (table, key): rows' own faults first, then references until nothing changes."""
    reasons = {}
    for r in integrity.integrity_audit(t).collect():
        if not r.rule.startswith("fk:") and r.rule != "repeated_row":
            reasons.setdefault((r.table_name, r.row_key), set()).add(r.rule)
    text = lambda row, columns: "|".join("" if row[c] is None else str(row[c]) for c in columns)
    rows = {name: [(text(r, table.key), r) for r in t[name].select(*table.columns).distinct().collect()]
            for name, table in TABLES.items()}
    while True:
        accepted = {name: {k for k, _ in rows[name] if (name, k) not in reasons} for name in TABLES}
        before = sum(map(len, reasons.values()))
        for name, table in TABLES.items():
            for key, r in rows[name]:
                bad = [ref.rule for ref in table.references if all(r[c] is not None for c in ref.columns)
                       and text(r, ref.columns) not in accepted[ref.parent]]
                if name == "user_link" and r["target_id"] is not None and r["target_id"] not in accepted.get(
                        LINK_TARGETS.get(r["link_type"]), ()):
                    bad.append("fk:target_id")
                if bad:
                    reasons.setdefault((name, key), set()).update(bad)
        if sum(map(len, reasons.values())) == before:
            return {k: sorted(v) for k, v in reasons.items()}, rows


def check_load(t, folder):
    want, rows = plain_rejections(t)
    spark = t["users"].sparkSession
    for _ in range(2):  # loading again adds nothing
        got = loading.load_validated(t, f"{folder}/store", f"{folder}/quarantine").collect()
        assert {(r.table_name, r.row_key): r.reasons for r in got} == want and len(got) == len(want)
        for name in TABLES:
            good = [r for k, r in rows[name] if (name, k) not in want]
            assert sorted(map(str, spark.read.parquet(f"{folder}/store/{name}").collect())) == sorted(map(str, good))
            assert spark.read.parquet(f"{folder}/quarantine/{name}").count() == len(rows[name]) - len(good)


def test_load_matches_plain_python(spark, data_root, tmp_path):
    check_load(load_tables(spark, f"{data_root}/odd"), tmp_path)


def test_rejected_rows_take_their_dependants_along(spark, tmp_path):
    chain = [deployment(k, 1, "v1", compared_with=k + 1) for k in range(1, 7)] + [deployment(7, 1, "v1", compared_with=99)]
    ring = [deployment(10, 1, "v1", compared_with=11), deployment(11, 1, "v1", compared_with=10), deployment(12, 1, "v1", compared_with=10)]
    mixed = [snap(k, s, 0.5) for s in range(1, 9) for k in range(10, 50)]
    t = tables(spark, model=[model(1), model(2, category="none")], model_version=[version(1, "v1"), version(2, "v1")],
               training_run=[run(1, 1, "v1"), run(2, 2, "v1"), run(3, 1, "v1"), run(3, 1, "v1", status="Failed"), run(1, 1, "v1"),
                             *[run(k, 1, "v1") for k in range(10, 50)]],
               evaluation_metric=[snap(k, 1, 0.5) for k in (1, 2, 3)] + mixed, deployment=chain + ring)
    check_load(t, tmp_path)
    assert {r.deployment_id for r in spark.read.parquet(f"{tmp_path}/store/deployment").collect()} == {uid(6, k) for k in (10, 11, 12)}
    # A run's snapshots lie side by side in the store, which keeps its files small.
    runs = [r.run_id for r in spark.read.parquet(f"{tmp_path}/store/evaluation_metric").select("run_id").collect()]
    assert 1 + sum(a != b for a, b in zip(runs, runs[1:])) == len(set(runs)) == 41


def test_stored_keys_are_found_while_rows_are_checked(spark, tmp_path):
    t = tables(spark, model=[model(1)], model_version=[version(1, "v1")], training_run=[run(1, 1, "v1")],
               evaluation_metric=[snap(1, s, 0.5) for s in (1, 2, 3000)])
    stored = tables(spark, evaluation_metric=[snap(1, 2, 0.7), snap(1, 4, 0.5)])["evaluation_metric"]
    marked, _ = loading._marked(t["evaluation_metric"], TABLES["evaluation_metric"], t, stored, str(tmp_path))
    # The stored row differs, which is no conflict among the new rows.
    assert {(r.snapshot_id, r["__known"], r["__failed"]) for r in marked.collect()} == {(1, False, 0), (2, True, 0), (3000, False, 0)}


def test_defaults_fill_only_what_is_omitted(spark, tmp_path):
    t = tables(spark, model=[model(1), model(2)])
    got = loading.fill_all_defaults({"model": t["model"].drop("model_id", "is_public")}, t, str(tmp_path / "a")).collect()
    assert {(r.column_name, r.rows, r.distinct_values) for r in got} == {("model_id", 2, 2), ("is_public", 2, 1)}
    rows = spark.read.parquet(str(tmp_path / "a" / "model")).collect()
    assert {r.model_name for r in rows} == {"M1", "M2"} and not any(r.is_public for r in rows)
    assert not {r.model_id for r in rows} & {uid(2, 1), uid(2, 2)}
