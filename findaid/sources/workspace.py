"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from findaid.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Environment variable used in local mode when no checkpoint directory is configured.
LOCAL_DIR_ENV_VAR = "FINDAID_LOCAL_DIR"

# The current thread's checkpoint directory. It is a Spark local property, so a job's child threads inherit it.
_STEPS_DIR_PROPERTY = "findaid.steps.folder"


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`.

    Only a local session may leave that unset. It then uses `FINDAID_LOCAL_DIR`, or else a folder in its warehouse.
    """
    sc = spark.sparkContext
    directory = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not directory and sc.master.partition("[")[0] == "local":
        directory = (
            os.environ.get(LOCAL_DIR_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/findaid"
        )
    if not directory:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    return directory.rstrip("/")


def resolve_output_dir(spark: SparkSession, target: str | None) -> str:
    """Return a job's output directory: `target` if given, otherwise a unique path under the shared directory."""
    return (
        str(target).rstrip("/")
        if target
        else f"{shared_folder(spark)}/findaid-{uuid4().hex}"
    )


def checkpoint(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `rows` as Parquet in the shared directory and read them back to truncate their lineage.

    Unlike `DataFrame.checkpoint`, this gives later steps column pruning and accurate size statistics, so estimation
    errors don't compound across loop iterations. The files are retained until the application ends.
    """
    return _write_and_read_back(rows, _new_step_path(rows.sparkSession), *partition_by)


def bucketed_checkpoint(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Checkpoint `rows` bucketed by `key`, so that repeated joins and aggregations on that key avoid a shuffle."""
    spark = rows.sparkSession
    table_name = f"findaid_{uuid4().hex}"
    writer = rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=files.qualify_path(spark, f"{_new_step_path(spark)}/rows"),
    )
    # Dropping the table is safe: the plan retains the bucketing, and an external table's files are not deleted.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _new_step_path(spark: SparkSession) -> str:
    steps_dir = spark.sparkContext.getLocalProperty(_STEPS_DIR_PROPERTY)
    return (
        f"{steps_dir}/{uuid4().hex}"
        if steps_dir
        else files.TempDirectory(spark, shared_folder(spark)).path
    )


def _write_and_read_back(
    rows: DataFrame, directory: str, *partition_by: str
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(f"{directory}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{directory}/rows")


@contextmanager
def short_lived_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Delete the block's checkpoints on exit, so that they don't accumulate in a long-running application."""
    temp_dir = files.TempDirectory(spark, shared_folder(spark))
    previous_dir = spark.sparkContext.getLocalProperty(_STEPS_DIR_PROPERTY)
    spark.sparkContext.setLocalProperty(_STEPS_DIR_PROPERTY, temp_dir.path)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_STEPS_DIR_PROPERTY, previous_dir)
        temp_dir.remove()


def observe_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates as observed metrics, computed during the next action.

    Write the returned DataFrame directly: in a job's final stage, a retried task is counted only once.
    """
    observation = Observation()
    metrics = (F.expr(f"{sql} AS `{name}`") for name, sql in aggregates.items())
    return rows.observe(observation, *metrics), observation


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and return the result along with SQL aggregates computed in the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return checkpoint(rows), observation.get


class IterativeCheckpointer:
    """Checkpoints the state of an iterative algorithm, keeping only the latest iteration on disk."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = _get_steps_parent_dir(spark)
        self._current: files.TempDirectory | None = None

    def advance(
        self, rows: DataFrame, /, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint the next state like `checkpoint_with_metrics`. The previous state becomes unreadable."""
        previous_dir, self._current = self._current, files.TempDirectory(
            self._spark, self._parent
        )
        rows, observation = observe_metrics(rows, **aggregates or {"rows": "count(*)"})
        state = _write_and_read_back(rows, self._current.path), observation.get
        if previous_dir:
            previous_dir.remove()
        return state


class AppendOnlyCheckpoint:
    """A checkpoint that accumulates rows across iterations without rewriting earlier results."""

    def __init__(self, initial_rows: DataFrame, *partition_by: str):
        self._spark = initial_rows.sparkSession
        self._schema = initial_rows.schema
        self._partition_by = partition_by
        self._path = f"{files.TempDirectory(self._spark, _get_steps_parent_dir(self._spark)).path}/rows"
        self.append(initial_rows)

    def append(self, rows: DataFrame) -> None:
        """Materialize and append `rows`, which must match the checkpoint's schema."""
        rows.write.partitionBy(*self._partition_by).parquet(self._path, mode="append")

    @property
    def rows(self) -> DataFrame:
        """All rows appended so far."""
        return self._spark.read.schema(self._schema).parquet(self._path)


def _get_steps_parent_dir(spark: SparkSession) -> str:
    return spark.sparkContext.getLocalProperty(_STEPS_DIR_PROPERTY) or shared_folder(
        spark
    )
