"""Requested deletes against plain Python on random tables (all made up), and which tables they touch."""

import random

import pytest

from builders import deployment, model, param, run, snap, tables, uid, user, version
from runlens.plans import deletes
from runlens.schema import LINK_TARGETS, TABLES


def random_tables(rng):
    """Small tables full of references, some of them NULL or naming nothing, and repeated rows."""
    ids, versions = range(6), ["v1", "v2"]
    pick = lambda: rng.choice(ids)
    link = lambda kind, role: {"user_id": uid(1, pick()), "link_type": kind, "target_id": uid({"model": 2, "dataset": 3, "deployment": 6}[kind], pick()),
                               "link_role": role}
    rows = {
        "users": [user(i) for i in ids if i != 5],
        "model": [model(i) for i in ids if i != 5],
        "dataset": [{"dataset_id": uid(3, i), "dataset_name": "d", "status": "Active"} for i in ids if i != 5],
        "model_version": [version(i, v) for i in ids for v in versions if rng.random() < 0.8],
        "dataset_version": [{"dataset_id": uid(3, i), "version_no": v} for i in ids for v in versions],
        "training_run": [run(i, pick(), rng.choice(versions), user=rng.choice([None, *ids])) for i in range(12)],
        "hyperparameter": [param(rng.randrange(14), "epochs", "1") for _ in range(9)],
        "evaluation_metric": [snap(rng.randrange(14), k, 0.5) for k in range(12)],
        "model_artifact": [{"artifact_id": uid(5, i), "user_id": rng.choice([None, uid(1, pick())]), "file_size": i,
                            "run_id": rng.choice([None, uid(4, rng.randrange(14))])} for i in range(9)],
        "deployment": [deployment(i, pick(), rng.choice(versions), compared_with=rng.choice([None, *ids])) for i in ids],
        "dataset_used": [{"run_id": uid(4, rng.randrange(14)), "dataset_id": uid(3, pick()), "version_no": rng.choice(versions), "split_type": "Full"}
                         for _ in range(9)],
        "user_link": [link(kind, "Owner") for kind in LINK_TARGETS for _ in range(6)],
    }
    return {name: found + rng.sample(found, 2) for name, found in rows.items()}


def plain_delete(rows, requested):
    """Deletes row by row until no reference names a deleted row."""
    gone = {name: {id(r) for r in found if tuple(r.get(c) for c in TABLES[name].key) in requested.get(name, ())} for name, found in rows.items()}
    cleared = {name: set() for name in rows}
    while True:
        keys = {name: {tuple(r.get(c) for c in TABLES[name].key) for r in found if id(r) in gone[name]} for name, found in rows.items()}
        before = sum(map(len, gone.values()))
        for name, found in rows.items():
            for r in found:
                for ref in TABLES[name].references:
                    if tuple(r.get(c) for c in ref.columns) in keys[ref.parent]:
                        (cleared if ref.clears else gone)[name].add(id(r))
                if name == "user_link" and (r["target_id"],) in keys[LINK_TARGETS[r["link_type"]]]:
                    gone[name].add(id(r))
        if sum(map(len, gone.values())) == before:
            return gone, cleared


@pytest.mark.parametrize("seed", range(3))
def test_deletes_match_plain_python_and_leave_no_dangling_row(spark, tmp_path, seed):
    rng = random.Random(seed)
    rows = random_tables(rng)
    requested = {name: {tuple(r.get(c) for c in TABLES[name].key) for r in rng.sample(rows[name], 2)}
                 for name in rng.sample(list(TABLES), 4)}
    t = tables(spark, **rows)
    schema = lambda name: ", ".join(f"{c} {TABLES[name].schema[c].dataType.simpleString()}" for c in TABLES[name].key)
    requests = {name: spark.createDataFrame(sorted(keys), schema(name)) for name, keys in requested.items()}
    got = {r.table_name: r for r in deletes.delete_rows(t, requests, str(tmp_path / "new"), TABLES).collect()}
    gone, cleared = plain_delete(rows, requested)
    for name, found in rows.items():
        left = [r for r in found if id(r) not in gone[name]]
        lost = [r for r in left if id(r) in cleared[name]]
        assert tuple(got[name])[1:] == (len(found), len(found) - len(left), len(left), len(lost)), name
        columns = {c for ref in TABLES[name].references if ref.clears for c in ref.columns}
        stored = spark.read.schema(TABLES[name].schema).parquet(str(tmp_path / "new" / name))
        key = lambda r: tuple(str(r.get(c)) for c in TABLES[name].key)
        assert sorted(key(r.asDict()) for r in stored.collect()) == sorted(map(key, left))
        if columns:
            c, = columns
            assert stored.where(f"{c} IS NULL").count() == sum(r.get(c) is None for r in left) + len(lost)


def test_only_affected_tables_are_written(spark, tmp_path):
    assert deletes.affected_tables(["training_run"]) == ["training_run", "hyperparameter", "evaluation_metric", "model_artifact", "dataset_used"]
    assert deletes.affected_tables(["users"]) == ["users", "training_run", "model_artifact", "user_link"]
    assert deletes.affected_tables(["model_artifact"]) == ["model_artifact"]
    t = tables(spark, model=[model(1)])
    with pytest.raises(ValueError, match="model_version"):
        deletes.delete_rows(t, {"model": t["model"]}, str(tmp_path / "new"), ["model"])
