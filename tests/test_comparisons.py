"""Span figures, reports from changes, A/B intervals, similar sets and covering intervals. All rows are made up."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from builders import T0, deployment, model, run, snap, tables, uid, version
from runlens.operators.intervals import join_covering
from runlens.operators.similarity import similar_sets
from runlens.plans import changes, reports, significance, summaries
from runlens.sources.tables import load_tables

DAY = dt.timedelta(days=1)


def test_month_spans_keep_within_the_stated_errors(spark, data_root, tmp_path):
    t = load_tables(spark, f"{data_root}/sf0.01")
    stored = summaries.write_month_summaries(t, str(tmp_path / "months"))
    runs = {r.run_id: r for r in t["training_run"].distinct().collect()}
    scores = {}
    for r in t["evaluation_metric"].select("run_id", "snapshot_id", "f1_score").distinct().collect():
        if r.run_id in runs and runs[r.run_id].status == "Completed":
            scores.setdefault(runs[r.run_id].start_time.strftime("%Y-%m"), []).append(float(r.f1_score))
    months = sorted({r.start_time.strftime("%Y-%m") for r in runs.values()})
    got = summaries.month_span_figures(stored).collect()
    assert len(got) == len({(r.first_month, r.last_month) for r in got}) == len(months) * (len(months) + 1) // 2
    for r in random.Random(1).sample(got, 60):
        inside = [x for x in runs.values() if r.first_month <= x.start_time.strftime("%Y-%m") <= r.last_month]
        users = len({x.user_id for x in inside} - {None})
        f1 = np.sort(np.concatenate([[], *[s for m, s in scores.items() if r.first_month <= m <= r.last_month]]))
        assert (r.runs, r.snapshots) == (len(inside), len(f1)) and abs(r.approx_users - users) <= 0.05 * users
        for share, value in ((0.5, r.approx_p50_f1), (0.9, r.approx_p90_f1)):
            first, last = np.searchsorted(f1, value), np.searchsorted(f1, value, "right")
            slack = max(0.01 * len(f1), 1)
            assert value in f1 if len(f1) else value is None
            assert not len(f1) or first - slack <= share * len(f1) <= last + slack


def test_reports_from_changes_equal_full_recomputation(spark, tmp_path):
    rng = random.Random(2)
    small = dict(model=[model(i, name=f"M{i // 2}", problem_type="NLP" if i % 3 else "Other") for i in range(5)],
                 model_version=[version(i, v) for i in range(5) for v in ("v1", "v2")],
                 training_run=[run(i, i % 5, rng.choice(["v1", "v2"]), status=rng.choice(["Completed", "Completed", "Failed"])) for i in range(20)])
    snaps = [snap(i, s, rng.choice([0.5, 0.7, 0.9]), acc=None if s == 70 else 0.5) for i in range(20) for s in (1, 2, 64, 70)]
    rng.shuffle(snaps)
    deliveries = [snaps[:40] + snaps[:5], snaps[30:], snaps[60:]]  # rows come again, in the same delivery and later
    t = tables(spark, **small)
    withdrawn = t["training_run"].where("run_id <= '%s'" % uid(4, 6))
    state, out = changes.empty_state(spark), iter(range(100))
    new = lambda: str(tmp_path / str(next(out)))
    same = lambda found, tables_: all(Counter(found[name].collect()) == Counter(getattr(reports, name)(tables_).collect()) for name in found)
    for delivery in deliveries:
        state = changes.changed_state(state, new(), added=tables(spark, evaluation_metric=delivery)["evaluation_metric"])
    full = tables(spark, **small, evaluation_metric=snaps)
    assert same(changes.reports_from_state(state, t, new()), full)
    state = changes.changed_state(state, new(), withdrawn=withdrawn)
    left = tables(spark, **small, evaluation_metric=[s for s in snaps if s["run_id"] > uid(4, 6)])
    assert same(changes.reports_from_state(state, t, new()), left)
    again = changes.changed_state(state, new(), added=full["evaluation_metric"], withdrawn=withdrawn)
    assert same(changes.reports_from_state(again, t, new()), left)


def test_ab_intervals_cover_the_true_lead(spark):
    rng = np.random.default_rng(3)
    lead, runs, snaps = 0.01, [], []
    pairs = 120
    for i in range(2 * pairs):  # a baseline and its challenger in turn
        for _ in range(30):
            level = 0.8 + lead * (i % 2) + rng.normal(0, 0.02)
            runs.append(run(len(runs), i, "v1"))
            snaps += [snap(len(runs) - 1, s, round(level + rng.normal(0, 0.002), 4)) for s in (1, 2)]
    runs += [run(len(runs) + k, 900, "v1") for k in range(4)]
    snaps += [snap(len(runs) - k - 1, 1, 0.5) for k in range(4)]
    deployed = [deployment(i, i, "v1", compared_with=i - 1 if i % 2 else None) for i in range(2 * pairs)]
    deployed += [deployment(900, 900, "v1", compared_with=0), deployment(901, 0, "v1", compared_with=0), deployment(902, 0, "v7", compared_with=0)]
    t = tables(spark, training_run=runs, evaluation_metric=snaps, deployment=deployed, model=[model(i) for i in [*range(2 * pairs), 900]])
    got = {r.deployment_id: r for r in significance.deployment_ab_intervals(t).collect()}
    few, same, none = (got.pop(uid(6, i)) for i in (900, 901, 902))
    assert (few.challenger_runs, few.low, few.verdict) == (4, None, "insufficient_data") and round(few.f1_difference, 1) == -0.3
    assert (same.low, same.high, same.verdict) == (0.0, 0.0, "no_significant_diff")
    assert (none.challenger_runs, none.f1_difference, none.verdict) == (0, None, "insufficient_data")
    assert len(got) == pairs and all(r.low < r.f1_difference < r.high for r in got.values())
    assert sum(r.low <= lead <= r.high for r in got.values()) >= 0.88 * pairs
    assert {r.deployment_id: r for r in significance.deployment_ab_intervals(t).collect()}[uid(6, 1)] == got[uid(6, 1)]


def test_poisson_weights_have_mean_and_variance_one(spark):
    w = np.array([r.w for r in spark.range(40000).select(significance.poisson_weight("id").alias("w")).collect()])
    assert abs(w.mean() - 1) < 0.03 and abs(w.var() - 1) < 0.05 and abs((w == 0).mean() - np.exp(-1)) < 0.01


@pytest.mark.parametrize("percent", [50, 70, 100])
def test_similar_sets_match_comparing_all(spark, percent):
    rng = random.Random(4)
    sets = {(g, f"s{i}"): sorted(set(rng.choices("abcdefghij", [30, 20, 9, 5, 5, 3, 2, 1, 1, 1], k=rng.randint(0, 9)))) for g in "xy" for i in range(70)}
    df = spark.createDataFrame([(g, n, m) for (g, n), m in sets.items()], "g string, name string, m array<string>")
    got = {(r.g, r.name_a, r.name_b): round(r.similarity, 9) for r in similar_sets(df, ["g"], "name", "m", percent).collect()}
    want = {}
    for (g, a), x in sets.items():
        for (h, b), y in sets.items():
            if g == h and a < b and x and y and 100 * len(set(x) & set(y)) >= percent * len(set(x) | set(y)):
                want[g, a, b] = round(len(set(x) & set(y)) / len(set(x) | set(y)), 9)
    assert got == want and want


def test_moments_meet_every_interval_that_covers_them(spark):
    rng = random.Random(5)
    moments = [(k, T0 + rng.randint(-400, 400) * DAY / 4, rng.randint(0, 1)) for k in range(80)]
    spans = [(k, T0 + rng.randint(-500, 500) * DAY / 4, None if k % 7 == 0 else T0 + rng.randint(-500, 500) * DAY / 4, rng.randint(0, 1)) for k in range(40)]
    spans += [(99, T0 - 90000 * DAY, T0 + 90000 * DAY, 0)]
    got = join_covering(spark.createDataFrame(moments, "m int, at timestamp_ntz, key int"), "at",
                        spark.createDataFrame(spans, "i int, start timestamp_ntz, until timestamp_ntz, key int"), "start", "until", ["key"], 10)
    want = {(m, i) for m, at, a in moments for i, start, end, b in spans if a == b and start <= at and (end is None or at < end)}
    rows = [(r.m, r.i) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want)
