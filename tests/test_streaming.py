"""Streams survive a stop and restart from their checkpoint without losing or doubling rows."""

import datetime as dt

from builders import T0, run, snap, tables
from runlens import jobs
from runlens.schema import TABLES
from runlens.streaming import ingest


def _drop(spark, folder, name, rows):
    tables(spark, **{name: rows})[name].coalesce(1).write.mode("append").parquet(folder)


def test_run_ingest_restart_is_exactly_once(spark, tmp_path):
    src, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _drop(spark, src, "training_run", [run(1, 1, "v1"), run(2, 1, "v1"), run(1, 1, "v1")])
    first = ingest.ingest_deduplicated(ingest.table_stream(spark, src, "training_run"), ["run_id"], sink, ckpt)
    assert first.count() == 2
    # Stop, then a re-delivered copy and a new run arrive; restart from the checkpoint.
    _drop(spark, src, "training_run", [run(2, 1, "v1"), run(3, 1, "v1")])
    again = ingest.ingest_deduplicated(ingest.table_stream(spark, src, "training_run"), ["run_id"], sink, ckpt)
    assert sorted(r.run_id[-1] for r in again.collect()) == ["1", "2", "3"]
    assert again.columns == TABLES["training_run"].columns


def test_hourly_counts_and_best_f1_update_across_batches(spark, tmp_path):
    src = str(tmp_path / "runs")
    _drop(spark, src, "training_run", [run(1, 1, "v1", start=T0), run(2, 1, "v1", start=T0)])
    _drop(spark, src, "training_run", [run(1, 1, "v1", start=T0), run(3, 1, "v1", start=T0 + dt.timedelta(hours=1))])
    stream = ingest.table_stream(spark, src, "training_run", max_files_per_trigger=1)
    counts = ingest.hourly_run_status(stream, str(tmp_path / "sink"), str(tmp_path / "ckpt"))
    assert sorted((r.window_start.hour, r.runs) for r in counts.collect()) == [(12, 2), (13, 1)]

    msrc = str(tmp_path / "metrics")
    _drop(spark, msrc, "evaluation_metric", [snap(1, 1, 0.5), snap(2, 1, 0.7)])
    _drop(spark, msrc, "evaluation_metric", [snap(2, 1, 0.7), snap(1, 2, 0.7)])
    runs = tables(spark, training_run=[run(1, 1, "v1"), run(2, 1, "v1")])["training_run"]
    best = ingest.live_best_f1(ingest.table_stream(spark, msrc, "evaluation_metric", max_files_per_trigger=1),
                               runs, str(tmp_path / "bsink"), str(tmp_path / "bckpt")).collect()
    assert [(str(r.best_f1), r.best_run_id[-1], r.best_snapshot_id, r.snapshots) for r in best] == [
        ("0.7000", "1", 2, 3)]


def test_late_rows_are_flagged_against_the_previous_watermark(spark, tmp_path):
    src = str(tmp_path / "metrics")
    _drop(spark, src, "evaluation_metric", [snap(1, 1, 0.5, at=T0 + dt.timedelta(hours=5))])
    _drop(spark, src, "evaluation_metric", [snap(1, 2, 0.5, at=T0), snap(1, 3, 0.5, at=T0 + dt.timedelta(hours=4, minutes=30))])
    stream = ingest.table_stream(spark, src, "evaluation_metric", max_files_per_trigger=1)
    out = {r.snapshot_id: r.is_late for r in
           ingest.flag_late_rows(stream, "1 HOUR", str(tmp_path / "sink"), str(tmp_path / "ckpt")).collect()}
    assert out == {1: False, 2: True, 3: False}


def test_ingest_job_reads_a_table_stored_as_a_folder_and_resumes(spark, tmp_path):
    table = str(tmp_path / "training_run.parquet")
    _drop(spark, table, "training_run", [run(1, 1, "v1")])
    _drop(spark, table, "training_run", [run(2, 1, "v1")])
    assert jobs.stream_run_ingest(spark, str(tmp_path)).count() == 2
    _drop(spark, table, "training_run", [run(2, 1, "v1"), run(3, 1, "v1")])
    again = jobs.stream_run_ingest(spark, str(tmp_path)).collect()
    assert sorted(r.run_id[-1] for r in again) == ["1", "2", "3"]


def test_stuck_runs_alert_once_across_restarts(spark, tmp_path):
    hour = lambda h: dt.datetime(2025, 1, 1) + dt.timedelta(hours=h)
    event = lambda run_id, kind, h: (run_id, kind, hour(h), "m", None)
    arrivals = [  # made-up events, some delivered twice
        [event("done", "start", 0), event("stuck", "start", 0), event("early", "end", 1), event("late", "start", 2), event("edge", "start", 3)],
        [event("early", "start", 4), event("done", "end", 20), event("stuck", "start", 0), event("stuck", "start", 0), event("other", "start", 24)],
        [event("edge", "end", 27), event("late", "end", 40), event("stuck", "start", 0), event("other", "start", 24)],
        [event("new", "start", 48), event("done", "start", 0)]]
    seen = []
    for k, rows in enumerate(arrivals):
        spark.createDataFrame(rows, ingest.RUN_EVENTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(ingest.RUN_EVENTS).parquet(str(tmp_path / "in"))
        alerts = ingest.stuck_run_alerts(stream, "24 HOURS", str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
        seen.append(sorted((r.run_id, r.alert_time) for r in alerts.collect()))
    assert seen == [[], [("stuck", hour(24))], [("late", hour(26)), ("stuck", hour(24))],
                    [("late", hour(26)), ("other", hour(48)), ("stuck", hour(24))]]
