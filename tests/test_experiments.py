"""Numbers of any size, configurations written differently, deletes and merges on small tables."""

from pyspark.sql import functions as F

from builders import model, param, run, snap, tables, uid, version
from runlens.functions.numeric import number_key, number_order
from runlens.operators import ranking
from runlens.plans import deletes, reports, writes
from runlens.sources.tables import load_tables


def test_number_key_ignores_how_a_number_is_written(spark):
    same = [["0.001", "1e-3", " .0010", "+10E-4"], ["0", "-0.0", "0e9"], ["1e21", "1000000000000000000000"],
            ["-5.", "-5"], ["1e-40", "0.1e-39"]]
    rows = [(k, v) for k, values in enumerate(same) for v in values] + [(-1, "abc"), (-1, ""), (-1, "1\n"), (-1, None)]
    keys: dict[int, set] = {}
    for r in spark.createDataFrame(rows, "k int, v string").select("k", number_key(F.col("v")).alias("key")).collect():
        keys.setdefault(r.k, set()).add(r.key)
    assert keys.pop(-1) == {None}
    assert all(len(found) == 1 for found in keys.values()) and len(set.union(*keys.values())) == len(same)


def test_number_order_sorts_numbers_of_any_size(spark):
    ordered = ["-1e40", "-12", "-1.25", "-1.2", "-1", "-0.5", "-1e-40", "0", "1e-40", "0.001", "0.0012", "1", "1.2", "1.25", "9", "10", "1e40"]
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(ordered)], "k int, v string").orderBy(number_order(F.col("v")))
    assert [r.k for r in rows.collect()] == list(range(len(ordered)))


def test_centred_ranks_match_plain_python(spark):
    values = {"a": [3, 1, 1, 2, 3, 3, 7], "b": [5], "c": [4, 4]}
    counts = [(g, v, found.count(v)) for g, found in values.items() for v in set(found)]
    got = ranking.centred_ranks(spark.createDataFrame(counts, "g string, v int, n long"), ["g"], "v", "r").collect()
    # Twice the mean rank is twice the number of smaller values, plus that of equal ones, plus one.
    assert {(r.g, r.v): r.r for r in got} == {
        (g, v): 2 * sum(x < v for x in values[g]) + n - len(values[g]) for g, v, n in counts}


def test_rates_beyond_twenty_digits_stay(spark):
    t = tables(spark, model=[model(1)], model_version=[version(1, "v1")], training_run=[run(k, 1, "v1") for k in range(3)],
               hyperparameter=[param(0, "learning_rate", "1e21"), param(1, "learning_rate", "-1e21"), param(2, "learning_rate", "1e40")],
               evaluation_metric=[snap(k, 1, 0.5) for k in range(3)])
    for strict in (False, True):
        got = [(r.learning_rate, r.lr_bucket) for r in reports.lr_sensitivity(t, strict).collect()]
        assert sorted(got, key=str) == sorted([(10 ** 21, "very_high"), (-10 ** 21, "very_low"), (None, "very_high")], key=str)


def test_merging_a_delivery_again_changes_nothing(spark, tmp_path):
    t = tables(spark, training_run=[run(1, 1, "v1", status="Running"), run(2, 1, "v1")])
    delivery = tables(spark, training_run=[run(1, 1, "v1", user=3), run(1, 1, "v1", user=3), run(3, 1, "v1")])["training_run"]
    once = writes.merge_runs(t["training_run"], delivery, str(tmp_path / "a"))
    assert {r.run_id: (r.status, r.change) for r in once.collect()} == {
        uid(4, 1): ("Completed", "updated"), uid(4, 2): ("Completed", "kept"), uid(4, 3): ("Completed", "inserted")}
    twice = writes.merge_runs(once.drop("change"), delivery, str(tmp_path / "b"))
    assert sorted(once.drop("change").collect(), key=str) == sorted(twice.drop("change").collect(), key=str)


def test_deleting_runs_leaves_no_dangling_row(spark, tmp_path):
    t = tables(spark, training_run=[run(1, 1, "v1", status="Failed"), run(1, 1, "v1", status="Failed"), run(2, 1, "v1")],
               hyperparameter=[param(1, "lr", "1"), param(2, "lr", "1"), param(9, "lr", "1")], evaluation_metric=[snap(1, 1, 0.5)])
    out = str(tmp_path / "after")
    counts = {r.table_name: (r.rows_before, r.rows_deleted, r.rows_after) for r in
              deletes.delete_rows(t, {"training_run": t["training_run"].where("status = 'Failed'")}, out).collect()}
    assert counts == {"training_run": (3, 2, 1), "hyperparameter": (3, 1, 2), "evaluation_metric": (1, 1, 0),
                      "model_artifact": (0, 0, 0), "dataset_used": (0, 0, 0)}
    assert {r.run_id for r in spark.read.parquet(f"{out}/hyperparameter").collect()} == {uid(4, 2), uid(4, 9)}


def test_only_tables_in_use_need_to_exist(spark, tmp_path):
    tables(spark, training_run=[run(1, 1, "v1")])["training_run"].write.parquet(str(tmp_path / "training_run.parquet"))
    assert load_tables(spark, str(tmp_path))["training_run"].count() == 1
