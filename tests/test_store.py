from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from findaid.sources import files, workspace
from findaid.sources import store as store_module
from findaid.sources.store import Store, Table
from tests.support import list_data_files, rows

TOTALS = Table("totals", lambda df: df.groupBy("id").agg(F.sum("n").alias("n")))
LATEST = Table("latest")


def make_unit_counts_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=1).selectExpr("id", "1L AS n")


def test_failed_transaction_is_not_visible_to_readers(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.change(step=1) as txn:
        txn.merge(TOTALS, make_unit_counts_df(spark, 1))
    with pytest.raises(ZeroDivisionError), store.change(step=2) as txn:
        txn.merge(TOTALS, make_unit_counts_df(spark, 2))
        txn.replace(LATEST, make_unit_counts_df(spark, 2))
        raise ZeroDivisionError

    for reader in (store, Store(spark, str(tmp_path))):
        assert (rows(reader.read(TOTALS)), reader.notes, LATEST in reader) == (
            [(0, 1)],
            {"step": 1},
            False,
        )
    assert [Path(load_dir).parent.name for load_dir in store.unused_loads()] == [
        "latest",
        "totals",
    ]


def test_compaction_preserves_rows_and_limits_directory_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "LOADS_PER_LEVEL", 2)
    for num_rows in range(1, 6):
        with Store(spark, str(tmp_path)).change() as txn:
            txn.merge(TOTALS, make_unit_counts_df(spark, num_rows))

    totals_df = Store(spark, str(tmp_path)).read(TOTALS)
    assert rows(totals_df) == [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)]
    assert len({Path(file).parent for file in totals_df.inputFiles()}) == 2


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first = Store(spark, str(tmp_path))
    second = Store(spark, str(tmp_path))
    with first.change(writer="first"):
        pass
    with pytest.raises(FileExistsError), second.change(writer="second"):
        pass
    assert Store(spark, str(tmp_path)).notes == {"writer": "first"}


def test_reading_missing_table_raises_unless_schema_is_provided(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert rows(store.read(TOTALS, like=make_unit_counts_df(spark, 3))) == []
    with pytest.raises(FileNotFoundError):
        store.read(TOTALS)


def test_checkpoints_use_shared_dir_and_temporary_ones_are_deleted(spark):
    shared_dir = Path(spark.conf.get(workspace.CHECKPOINT_DIR_KEY))
    retained_df = workspace.checkpoint(make_unit_counts_df(spark, 1))
    original_files = list_data_files(shared_dir)
    with workspace.short_lived_checkpoints(spark):
        workspace.checkpoint(make_unit_counts_df(spark, 1))
        assert list_data_files(shared_dir) > original_files
    assert list_data_files(shared_dir) == original_files
    assert rows(retained_df) == [(0, 1)]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_falls_back_to_env_var_then_warehouse_dir(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/warehouse"}
    )
    monkeypatch.setenv(workspace.LOCAL_DIR_ENV_VAR, "/scratch/")
    assert workspace.shared_folder(session) == "/scratch"
    monkeypatch.delenv(workspace.LOCAL_DIR_ENV_VAR)
    assert workspace.shared_folder(session) == "file:/warehouse/findaid"


def test_iterative_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = workspace.IterativeCheckpointer(spark)
    first_df, _ = checkpointer.advance(spark.range(3))
    first_checkpoint_files = first_df.inputFiles()
    second_df, metrics = checkpointer.advance(
        first_df.selectExpr("id + 1 AS id"), total="sum(id)"
    )
    assert (rows(second_df), metrics) == ([(1,), (2,), (3,)], {"total": 6})
    assert not any(files.exists(spark, path) for path in first_checkpoint_files)
