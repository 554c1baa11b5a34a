"""Audits find planted faults exactly and report nothing on clean rows."""

import datetime as dt

from builders import T0, d, deployment, model, run, snap, tables, uid, user, version
from runlens.plans import integrity


def _clean(spark, **extra):
    base = dict(
        users=[user(1), user(2)],
        model=[model(1)],
        model_version=[version(1, "v1")],
        training_run=[run(1, 1, "v1", user=1, end=T0 + dt.timedelta(hours=1))],
        evaluation_metric=[snap(1, 1, 0.5)],
        deployment=[deployment(1, 1, "v1"), deployment(2, 1, "v1", compared_with=1)],
        user_link=[{"user_id": uid(1, 1), "link_type": "model", "target_id": uid(2, 1), "link_role": "Owner"}],
    )
    base.update(extra)
    return tables(spark, **base)


def _hits(df):
    return sorted((r.table_name, r.rule) for r in df.collect())


def test_clean_tables_have_no_violations(spark):
    assert integrity.integrity_audit(_clean(spark)).count() == 0


def test_planted_faults_are_found_once(spark):
    bad_run = run(2, 1, "v9", status="completed", user=3, end=T0 - dt.timedelta(days=1))
    t = _clean(spark,
               users=[user(1), user(2, first=None, email="u1@example.com"), user(4, first="x" * 51)],
               training_run=[run(1, 1, "v1", user=1), bad_run, bad_run],
               evaluation_metric=[snap(1, 1, 1.5), snap(1, 2, 0.5, loss=-0.1)],
               deployment=[deployment(1, 1, "v1", compared_with=1)])
    assert _hits(integrity.audit_not_null(t)) == [("users", "not_null:first_name")]
    assert _hits(integrity.audit_primary_key(t)) == [("training_run", "repeated_row")]
    assert _hits(integrity.audit_unique(t)) == [("users", "unique:email")] * 2
    assert ("training_run", "fk:model_id,version_no") in _hits(integrity.audit_foreign_key(t))
    assert ("training_run", "fk:user_id") in _hits(integrity.audit_foreign_key(t))
    assert _hits(integrity.audit_enum(t)) == [("training_run", "enum:status")]
    ranges = {(r.rule, r.value) for r in integrity.audit_range(t).collect()}
    assert ranges == {("range:f1_score", "1.5000"), ("range:validation_loss", "-0.1000")}
    assert _hits(integrity.audit_cross_column(t)) == [("deployment", "no_self_compare"),
                                                      ("training_run", "run_end_after_start")]
    assert _hits(integrity.audit_types(t)) == [("users", "width:first_name")]


def test_null_references_and_times_pass(spark):
    t = _clean(spark, training_run=[run(1, 1, "v1", user=None, end=None)],
               deployment=[deployment(1, 1, "v1", compared_with=None)])
    assert integrity.integrity_audit(t).count() == 0


def test_conflicting_rows_are_told_apart_from_repeats(spark):
    a = {"user_id": uid(1, 1), "link_type": "model", "target_id": uid(2, 1), "link_role": "Owner"}
    b = dict(a, link_role="Viewer")
    t = _clean(spark, user_link=[a, a, b])
    r = integrity.audit_primary_key(t).collect()
    assert [(x.rule, x.rows, x.distinct_rows) for x in r] == [("conflicting_rows", 3, 2)]


def test_integrity_audit_is_the_union_of_all_audits(spark, data_root):
    from runlens.sources.tables import load_tables

    t = load_tables(spark, f"{data_root}/odd")
    parts = [integrity.audit_not_null, integrity.audit_primary_key, integrity.audit_unique,
             integrity.audit_foreign_key, integrity.audit_enum, integrity.audit_range,
             integrity.audit_cross_column, integrity.audit_types]
    want = set()
    for audit in parts:
        want |= {(r.table_name, r.rule, r.row_key) for r in audit(t).collect()}
    got = [(r.table_name, r.rule, r.row_key) for r in integrity.integrity_audit(t).collect()]
    assert len(got) == len(set(got)) and set(got) == want
