"""Write paths: deletes leave no dangling rows, exports round-trip, appends are idempotent."""

import datetime as dt

from pyspark.sql import functions as F

from builders import T0, deployment, model, param, run, snap, tables, uid, user, version
from runlens.plans import deletes, integrity, reports, writes
from runlens.schema import TABLES


def _read_all(spark, out):
    return {n: spark.read.schema(TABLES[n].schema).parquet(f"{out}/{n}") for n in TABLES
            if n not in ("users", "dataset", "dataset_version")}


def test_model_cascade_clears_references_and_leaves_no_orphans(spark, tmp_path):
    old = dt.datetime(2023, 6, 1)
    t = tables(spark,
               model=[model(1, created_at=old), model(2)],
               model_version=[version(1, "v1"), version(2, "v1")],
               training_run=[run(1, 1, "v1"), run(1, 1, "v1"), run(2, 2, "v1"), run(3, 1, "v9")],
               hyperparameter=[param(1, "learning_rate", "0.01"), param(2, "learning_rate", "0.01")],
               evaluation_metric=[snap(1, 1, 0.5), snap(2, 1, 0.5)],
               deployment=[deployment(1, 1, "v1"), deployment(2, 2, "v1", compared_with=1)],
               user_link=[{"user_id": uid(1, 1), "link_type": "model", "target_id": uid(2, 1), "link_role": "Owner"},
                          {"user_id": uid(1, 1), "link_type": "deployment", "target_id": uid(6, 1),
                           "link_role": "Owner"},
                          {"user_id": uid(1, 1), "link_type": "model", "target_id": uid(2, 2), "link_role": "Owner"}])
    doomed = t["model"].where(F.col("created_at") < F.lit("2024-01-01").cast("timestamp_ntz"))
    out = str(tmp_path / "after")
    summary = {r.table_name: r.asDict() for r in deletes.delete_rows(t, {"model": doomed}, out).collect()}
    assert summary["training_run"]["rows_deleted"] == 2  # both copies of run 1; the orphan run 3 stays
    assert summary["deployment"]["refs_cleared"] == 1
    after = _read_all(spark, out)
    dep = {r.deployment_id: r.compared_with for r in after["deployment"].collect()}
    assert dep == {uid(6, 2): None}
    assert [r.target_id for r in after["user_link"].collect()] == [uid(2, 2)]
    assert {r.run_id for r in after["evaluation_metric"].collect()} == {uid(4, 2)}


def test_user_offboarding_sets_null(spark, tmp_path):
    t = tables(spark, users=[user(0xab, role="Surfer"), user(2)],
               training_run=[run(1, 1, "v1", user=0xab), run(2, 1, "v1", user=2),
                             dict(run(3, 1, "v1"), user_id=uid(1, 0xab).upper())],
               user_link=[{"user_id": uid(1, 0xab), "link_type": "model", "target_id": uid(2, 1), "link_role": "Owner"}])
    doomed = t["users"].where(F.col("role") == "Surfer")
    out = str(tmp_path / "after")
    summary = {r.table_name: (r.rows_deleted, r.refs_cleared)
               for r in deletes.delete_rows(t, {"users": doomed}, out).collect()}
    assert summary == {"users": (1, 0), "user_link": (1, 0), "training_run": (0, 1), "model_artifact": (0, 0)}
    runs = {r.run_id: r.user_id for r in spark.read.parquet(f"{out}/training_run").collect()}
    assert runs[uid(4, 1)] is None and runs[uid(4, 3)] == uid(1, 0xab).upper()


def test_csv_export_round_trips_text(spark, tmp_path):
    tricky = '{"provider": "a, \\"b\\"", "note": "line\\nbreak"}'
    t = tables(spark, model=[model(1, name=" M1 "), model(2, name='Quote "q", comma')], model_version=[version(1, "v1")],
               training_run=[run(1, 1, "v1")], evaluation_metric=[snap(1, 1, 0.5)],
               deployment=[deployment(1, 1, "v1", server=tricky, status="Production")])
    summary = reports.model_lifecycle_summary(t)
    back = writes.export_csv(summary, str(tmp_path / "csv"))
    expected = summary.select(*[F.col(c).cast("string").alias(c) if c != "deployed_at"
                                else F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c) for c in summary.columns])
    assert sorted(back.collect()) == sorted(expected.collect())
    text = "".join(open(p).read() for p in (tmp_path / "csv").glob("part-*"))
    assert ",NULL," in text and '" M1 "' in text and '"Quote ""q"", comma"' in text and '"a, \\""b\\""' in text


def test_csv_export_of_an_empty_report_is_a_header(spark, tmp_path):
    summary = reports.model_lifecycle_summary(tables(spark))
    back = writes.export_csv(summary, str(tmp_path / "csv"))
    assert back.columns == summary.columns and back.count() == 0
    assert "".join(p.read_text() for p in (tmp_path / "csv").glob("part-*")).strip() == ",".join(f'"{c}"' for c in summary.columns)


def test_metric_append_is_idempotent(spark, tmp_path):
    store = str(tmp_path / "metrics")
    t = tables(spark, training_run=[run(1, 1, "v1")], evaluation_metric=[snap(1, 1, 0.5)])
    t["evaluation_metric"].write.parquet(store)
    batch = tables(spark, evaluation_metric=[snap(1, 1, 0.5), snap(1, 2, 0.6), snap(1, 2, 0.6), snap(1, 3, 1.2),
                                             snap(9, 1, 0.5)])["evaluation_metric"]
    first = {(r.snapshot_id, r.run_id == uid(4, 1)): (r.outcome, tuple(r.reasons)) for r in
             writes.append_metric_batch(batch, store, t["training_run"], str(tmp_path / "q1")).collect()}
    assert first == {(1, True): ("dropped_repeat", ()), (2, True): ("appended", ()),
                     (3, True): ("rejected", ("range:f1_score",)), (1, False): ("rejected", ("fk:run_id",))}
    second = writes.append_metric_batch(batch, store, t["training_run"], str(tmp_path / "q1"))
    assert {r.outcome for r in second.collect() if r.snapshot_id == 2} == {"dropped_repeat"}
    assert spark.read.parquet(str(tmp_path / "q1")).count() == 2
    assert spark.read.parquet(store).count() == 2


def test_run_batch_all_or_nothing_and_quarantine(spark, tmp_path):
    t = tables(spark, users=[user(1)], model=[model(1)], model_version=[version(1, "v1")],
               training_run=[run(1, 1, "v1", user=1)])
    batch = tables(spark, training_run=[run(2, 1, "v1", user=1), run(3, 1, "v1", user=7),
                                        run(1, 1, "v1", user=1)])["training_run"]
    table = str(tmp_path / "runs")
    t["training_run"].write.parquet(table)
    v = {r.run_id: (r.accepted, tuple(r.reasons)) for r in
         writes.validate_run_batch(batch, t["training_run"], t["users"], t["model_version"], table).collect()}
    assert v == {uid(4, 2): (False, ()), uid(4, 3): (False, ("fk:user_id",)), uid(4, 1): (False, ("exists",))}
    assert spark.read.parquet(table).count() == 1
    q = {r.run_id: r.accepted for r in writes.validate_run_batch(
        batch, t["training_run"], t["users"], t["model_version"], table, str(tmp_path / "quarantine"),
        all_or_nothing=False).collect()}
    assert q == {uid(4, 2): True, uid(4, 3): False, uid(4, 1): False}
    assert spark.read.parquet(table).count() == 2
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 2


def test_dedupe_and_audit_writes(spark, tmp_path):
    t = tables(spark, training_run=[run(1, 1, "v1"), run(1, 1, "v1")])
    counts = {r.table_name: (r.rows_in, r.rows_out) for r in writes.dedupe_raw_rows(t, str(tmp_path / "d")).collect()}
    assert counts["training_run"] == (2, 1)
    v = writes.write_integrity_audit(t, str(tmp_path / "a"))
    assert v.count() == integrity.integrity_audit(t).count()
    assert spark.read.parquet(str(tmp_path / "a" / "summary")).count() > 0


def test_partitioned_store_rewrite_replaces_months(spark, tmp_path):
    out = str(tmp_path / "store")
    t = tables(spark, evaluation_metric=[snap(1, 1, 0.5, at=T0), snap(1, 1, 0.5, at=T0),
                                         snap(1, 2, 0.5, at=T0 + dt.timedelta(days=40))])
    first = {r.year_month: r.rows for r in writes.write_partitioned_metric_store(t, out).collect()}
    assert first == {"2025-01": 1, "2025-02": 1}
    again = {r.year_month: r.rows for r in writes.write_partitioned_metric_store(t, out).collect()}
    assert again == first
    pruned = spark.read.parquet(out).where(F.col("year_month") == "2025-02")
    assert "PartitionFilters: [isnotnull(year_month" in pruned._jdf.queryExecution().executedPlan().toString()
    fewer = tables(spark, evaluation_metric=[snap(1, 1, 0.5, at=T0)])
    assert [r.year_month for r in writes.write_partitioned_metric_store(fewer, out).collect()] == ["2025-01"]


def test_refresh_writes_each_report_as_built_directly(spark, data_root, tmp_path):
    from collections import Counter

    from runlens.sources.tables import load_tables

    t = load_tables(spark, f"{data_root}/odd")
    out = str(tmp_path / "reports")
    counts = {r.report_name: r.rows for r in writes.refresh_reports(t, out).collect()}
    assert set(counts) == set(writes.STANDARD_REPORTS)
    for name, build in writes.STANDARD_REPORTS.items():
        direct = build(t)
        written = spark.read.parquet(f"{out}/{name}")
        assert written.columns == direct.columns
        assert Counter(map(tuple, written.collect())) == Counter(map(tuple, direct.collect())), name
        assert counts[name] == direct.count()


def test_refresh_reads_the_snapshots_once_and_keeps_long_runs_whole(spark, tmp_path):
    from collections import Counter

    class Counted(dict):
        asked = Counter()

        def __getitem__(self, name):
            self.asked[name] += 1
            return super().__getitem__(name)

    # Run 1 spans several blocks of snapshot numbers, ties for its best score across them and comes partly twice.
    long = [snap(1, s, 0.9 if s in (3, 5000) else 0.1 + s % 7 / 10) for s in (*range(1, 9), 1023, 1024, 1025, 5000, 9001)]
    t = tables(spark, model=[model(1), model(2)], model_version=[version(1, "v1"), version(2, "v1")],
               training_run=[run(1, 1, "v1"), run(2, 1, "v1"), run(3, 2, "v1", status="Failed"), run(4, 2, "v9"), run(1, 1, "v1")],
               evaluation_metric=[*long, *long[:4], snap(2, 1, 0.4), snap(3, 1, 0.99), snap(4, 1, 0.7)])
    counted = Counted(t)
    writes.refresh_reports(counted, str(tmp_path / "reports")).collect()
    assert counted.asked["evaluation_metric"] == 1
    for name, build in writes.STANDARD_REPORTS.items():
        written = spark.read.parquet(str(tmp_path / "reports" / name))
        assert Counter(map(tuple, written.collect())) == Counter(map(tuple, build(t).collect())), name
