"""Failure patterns, variance shares and lasting shifts against brute force and planted effects. All rows are made up."""

import random
from itertools import combinations
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import T0, param, run, tables, uid, version
from runlens.plans import patterns


def test_failure_patterns_match_counting_all_sets(spark, tmp_path):
    rng = random.Random(1)
    runs, params, used = [], [], []
    for i in range(240):
        optimizer, rate, v = rng.choice(["adam", "sgd"]), rng.choice(["0.10", "1e-1", " .1", "3", "x"]), rng.choice(["v1", "v2", "v9"])
        risky = optimizer == "sgd" and rate == "3"
        runs.append(run(i, 1, v, status="Failed" if rng.random() < (0.8 if risky else 0.2) else rng.choice(["Completed"] * 5 + ["Running"])))
        params += [param(i, "optimizer", optimizer, "string"), param(i, "learning_rate", rate), param(i, "random_state", str(i))]
        used += [{"run_id": uid(4, i), "dataset_id": d, "version_no": "v1", "split_type": s} for d in "ab" if rng.random() < 0.5 for s in ("Train", "Test")]
    t = tables(spark, training_run=runs + runs[:9], hyperparameter=params + params[:9], dataset_used=used,
               model_version=[version(1, "v1", algorithm="tree"), version(1, "v2", algorithm="net")])
    plain = {"0.10": "0.1", "1e-1": "0.1", " .1": "0.1"}
    traits = {r["run_id"]: {"algorithm=" + {"v1": "tree", "v2": "net"}[r["version_no"]]} for r in runs
              if r["status"] in ("Completed", "Failed") and r["version_no"] != "v9"}
    for row in params:
        if row["run_id"] in traits and row["parameter_name"] != "random_state":
            traits[row["run_id"]].add(f"{row['parameter_name']}={plain.get(row['value'], row['value'])}")
    for row in used:
        traits.get(row["run_id"], set()).add("dataset=" + row["dataset_id"])
    failed = {r["run_id"] for r in runs if r["status"] == "Failed"} & set(traits)
    want = {}
    for size in range(1, 6):
        for chosen in combinations(sorted(set().union(*traits.values())), size):
            having = {r for r, found in traits.items() if set(chosen) <= found}
            if len(having) >= 10 and len(having & failed) * len(traits) * 2 >= 3 * len(having) * len(failed):
                want[chosen] = (len(having), len(having & failed))
    got = {tuple(r.traits): (r.runs, r.failed) for r in patterns.failure_patterns(t, str(tmp_path / "traits")).collect()}
    assert got == want and ("learning_rate=3", "optimizer=sgd") in got
    calm = {**t, "training_run": t["training_run"].where("status != 'Failed'")}
    assert patterns.failure_patterns(calm, str(tmp_path / "calm")).count() == 0


def test_plain_numbers(spark):
    texts = {"1e-3": "0.001", ".50": "0.5", " +07 ": "7", "-1.250E2": "-125", "0.0": "0", "12.5": "12.5", "1e999999999": "1e999999999", "abc": None, "": None}
    got = spark.createDataFrame([(x,) for x in texts], "x string").select("x", patterns.plain_number(F.col("x")).alias("y"))
    assert {r.x: r.y for r in got.collect()} == texts


def test_plain_numbers_work_out_each_key_once(spark):
    def steps(number):
        plan = spark.range(1).select(number(F.col("id").cast("string")))._jdf.queryExecution().analyzed().toString()
        return plan.count("^([+-]?)([0-9]*)")
    assert steps(patterns.plain_number) == steps(patterns.number_key) > 0


def test_numbers_that_are_plain_already_stay(spark):
    texts = {"0": "0", "-0": "0", "-0.5": "-0.5", "100": "100", "007": "7", "0.50": "0.5", "5.": "5", "1" + "0" * 1001: "1e1001"}
    got = spark.createDataFrame([(x,) for x in texts], "x string").select("x", patterns.plain_number(F.col("x")).alias("y"))
    assert {r.x: r.y for r in got.collect()} == texts


def shares(spark, rows, outcomes=("y",)):
    df = spark.createDataFrame(rows, ", ".join([*(f"{o} double" for o in outcomes), "a string", "b string", "c string"]))
    return {(r.outcome, r.setting_a, r.setting_b): r.share for r in patterns.variance_shares(df, list(outcomes), ["c", "b", "a"]).collect()}


def test_planted_interaction_and_main_effect_stand_out(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(1500):
        a, b, c = rng.random(), rng.choice(["16", "32", "64", None]), rng.choice(["adam", "sgd", "rmsprop"])
        rows.append((float((a < 0.4) != (b in ("16", "32"))), 2.0 * (c == "sgd") + rng.gauss(0, 0.5), 1.0, f"{a:.6f}", b, c))
    found = shares(spark, rows, ("both", "one", "same"))
    assert found["both", "a", "b"] > 0.7 and found["one", "c", "c"] > 0.7
    assert all(v < 0.05 for k, v in found.items() if k not in {("both", "a", "b"), ("one", "c", "c"), ("both", "a", "a"), ("both", "b", "b")})
    assert {v for k, v in found.items() if k[0] == "same"} == {0.0}
    assert all(sum(v for k, v in found.items() if k[0] == o) <= 1 + 1e-9 for o in ("both", "one"))


def brute_breaks(x, shortest):
    n, v = len(x), (np.diff(x).astype(float) ** 2).mean() / 2
    deviation = lambda part: float(((part - part.mean()) ** 2).sum())
    options = []
    for k in range(n // shortest):
        for cuts in combinations(range(shortest, n - shortest + 1), k):
            if all(b - a >= shortest for a, b in zip((0, *cuts), (*cuts, n))):
                options.append((round(sum(map(deviation, np.split(x, cuts))) + 4 * v * log(n) * k, 6), k, cuts))
    return list(min(options)[2])


@pytest.mark.parametrize("seed", range(40))
def test_best_breaks_match_trying_all_cuts(seed):
    rng = np.random.default_rng(seed)
    level = np.repeat(rng.integers(0, 4, 5) * 300, rng.integers(1, 6, 5))
    x = 5000 + level + rng.integers(-60, 60, len(level)) * (seed % 4)
    if len(x) >= 6:
        assert patterns.best_breaks(x, 3) == brute_breaks(x, 3)


def test_breaks_are_found_in_shifts_and_not_in_noise():
    rng = np.random.default_rng(7)
    noise = rng.normal(9000, 50, 600).astype(int)
    assert patterns.best_breaks(noise) == [] == patterns.best_breaks(np.full(50, 9000))
    shifted = noise - 400 * (np.arange(600) >= 350)
    assert patterns.best_breaks(shifted) == [350] and patterns.best_breaks(shifted + 12345) == [350]


def test_change_points_come_from_final_scores_of_completed_runs(spark):
    import datetime as dt

    from builders import snap
    at = lambda i: T0 + dt.timedelta(days=i)
    runs = [run(i, 1, "v1", start=at(i)) for i in range(12)] + [run(20, 1, "v1", status="Failed", start=at(3)), run(21, 2, "v1")]
    snaps = [snap(i, s, (0.9 if i < 6 else 0.7) + 0.001 * (i % 2) if s == 2 else 0.1) for i in range(12) for s in (1, 2)] + [snap(20, 1, 0.2), snap(21, 1, 0.2)]
    t = tables(spark, training_run=runs + runs[:3], evaluation_metric=snaps + snaps[:3])
    (r,) = patterns.model_f1_change_points(t).collect()
    assert (r.first_run_id, r.start_time) == (uid(4, 6), at(6))
    assert (round(r.mean_before, 6), round(r.mean_after, 6)) == (0.9005, 0.7005)
