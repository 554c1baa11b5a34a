"""The published tables keep the declared rules, and registry documents survive JSON. All rows are made up."""

from builders import model, run, snap, tables, uid, version
from runlens.plans import loading, publishing
from runlens.schema import TABLES
from runlens.sources.tables import load_tables


def test_published_tables_have_unique_keys_and_no_dangling_rows(spark, data_root, tmp_path):
    store = str(tmp_path / "store")
    loading.load_validated(load_tables(spark, f"{data_root}/odd"), store, str(tmp_path / "quarantine"))
    accepted = {name: spark.read.schema(table.schema).parquet(f"{store}/{name}") for name, table in TABLES.items()}
    out = str(tmp_path / "declared")
    first, again = ({r.table_name: r["rows"] for r in publishing.publish_declared_schema(accepted, out).collect()} for _ in range(2))
    assert first == again and len(first) == 15
    assert first["model_created"] + first["registers"] + first["deploys"] == accepted["user_link"].count()
    new = {name: spark.read.parquet(f"{out}/{name}") for name in first}
    keys = {"model_created": (["user_id", "model_id"], "model"), "registers": (["user_id", "dataset_id"], "dataset"),
            "deploys": (["deployment_id", "user_id"], "deployment"), "files": (["artifact_id", "file_type"], "model_artifact")}
    for name, (key, parent) in keys.items():
        assert new[name].select(key).distinct().count() == first[name] > 0
        column, = set(key) & set(TABLES[parent].key)
        assert new[name].join(new[parent], column, "left_anti").isEmpty()
    assert "file_types" not in new["model_artifact"].columns


def test_registry_documents_read_back_with_empty_lists(spark, tmp_path):
    t = tables(spark, model=[model(1, name='Line\n"break"'), model(2)], model_version=[version(1, "v10"), version(1, "v2")],
               training_run=[run(1, 1, "v2"), run(1, 1, "v2"), run(2, 1, "v2", status="Failed"), run(3, 1, "v9")],
               evaluation_metric=[snap(1, 1, 0.5), snap(2, 1, 0.9)],
               dataset_used=[{"run_id": uid(4, 1), "dataset_id": d, "version_no": "v1"} for d in ("b", "a", "a")])
    got = {r.model_name: r for r in publishing.model_registry_documents(t, str(tmp_path / "docs")).collect()}
    first, second = got['Line\n"break"'], got["M2"]
    assert second.owners == [] and second.versions == []
    assert [(v.version_no, v.runs, v.datasets, v.deployments) for v in first.versions] == [("v10", 0, [], []), ("v2", 2, ["a", "b"], [])]
    assert str(first.versions[1].best_f1) == "0.5000" and first.versions[0].best_f1 is None
