"""Working sessions agree with a sort-and-split over each user's runs."""

import datetime as dt

import pandas as pd
import pytest

from builders import T0, run, tables
from runlens.plans import analytics
from runlens.sources.tables import load_tables


def _brute_force(runs: pd.DataFrame, gap_minutes: int) -> set:
    r = runs.drop_duplicates().dropna(subset=["user_id", "start_time"]).sort_values(["user_id", "start_time"])
    out = set()
    for user, g in r.groupby("user_id"):
        starts = g["start_time"].tolist()
        session = []
        for i, row in enumerate(g.itertuples()):
            if i and (row.start_time - starts[i - 1]) > pd.Timedelta(minutes=gap_minutes):
                out.add(_summary(user, session))
                session = []
            session.append(row)
        out.add(_summary(user, session))
    return out


def _summary(user, session):
    return (user, session[0].start_time.to_pydatetime(), max(s.start_time for s in session).to_pydatetime(),
            len({s.run_id for s in session}), len({s.run_id for s in session if s.status == "Completed"}),
            len({s.model_id for s in session if s.model_id is not None}))


def _got(df) -> set:
    return {(r.user_id, r.session_start, r.last_start, r.runs, r.completed_runs, r.models) for r in df.collect()}


@pytest.mark.parametrize("folder,gap", [("odd", 60), ("sf0.01", 60), ("sf0.01", 7)])
def test_sessions_match_sort_and_split(spark, data_root, folder, gap):
    runs = pd.read_parquet(f"{data_root}/{folder}/training_run.parquet",
                           columns=["run_id", "user_id", "start_time", "status", "model_id"])
    t = load_tables(spark, f"{data_root}/{folder}")
    assert _got(analytics.user_activity_sessions(t, gap)) == _brute_force(runs, gap)


def test_sessions_at_gap_and_bucket_edges(spark):
    base = dt.datetime(2025, 1, 1, 0, 59, 59)
    second = base + dt.timedelta(seconds=2)                # across a bucket edge, two seconds apart
    tied = second + dt.timedelta(minutes=60)               # exactly one gap later, twice
    at = [base, second, tied, tied, tied + dt.timedelta(minutes=60, microseconds=1), base + dt.timedelta(days=3)]
    t = tables(spark, training_run=[run(i, 1, "v1", user=1, start=s) for i, s in enumerate(at)]
               + [run(9, 1, "v1", user=None, start=T0)])
    got = sorted((r.session_start, r.runs) for r in analytics.user_activity_sessions(t, 60).collect())
    assert got == [(at[0], 4), (at[4], 1), (at[5], 1)]
