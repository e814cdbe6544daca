"""Apply a stream's micro-batches to a store with exactly-once semantics.

Arbitrarily late rows must still be counted, which rules out watermarks. To avoid unbounded state on the executors,
state is kept in the store's tables, and each batch reads only the part it can affect.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from findaid.sources import files
from findaid.sources.responses import without_copies
from findaid.sources.store import Change, Store, Table
from findaid.sources.tables import SCHEMAS, table_path
from findaid.sources.workspace import checkpoint_with_metrics, short_lived_checkpoints

Update = Callable[[DataFrame, Change], None]

# Approximate input size of each micro-batch when processing a backlog.
BYTES_PER_BATCH = 256 * 2**30

SEEN_SEQS = Table("seen")


def create_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a file stream reader, overriding Spark's default of skipping files a week older than the latest one."""
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=BYTES_PER_BATCH, maxFileAge="36500d"
    )


def read_response_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the response log as a Parquet file stream."""
    path = table_path(data_dir, "responses")
    if files.is_file(spark, path):
        # The file source accepts only directories and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return create_file_stream_reader(spark, SCHEMAS["responses"]).parquet(path)


def deduplicate_across_batches(batch: DataFrame, change: Change) -> DataFrame:
    """Deduplicate by `seq` within and across batches, for updates that would otherwise double-count rows."""
    deduplicated, seq_range = checkpoint_with_metrics(
        without_copies(batch), first="min(seq)", last="max(seq)"
    )
    if SEEN_SEQS in change.store:
        seen_seqs = change.store.read(SEEN_SEQS).filter(
            F.col("seq").between(seq_range["first"], seq_range["last"])
        )
        deduplicated = deduplicated.join(seen_seqs, "seq", "left_anti")
    change.append(SEEN_SEQS, deduplicated.select("seq"))
    return deduplicated


def run_stream(
    stream: DataFrame, path: str, update: Update, trigger_interval: str | None = None
) -> Store:
    """Apply `update` to each new micro-batch of `stream` as a single commit to the store at `path`.

    Returns the store once all available data is processed. If `trigger_interval` is set (e.g. `1 minute`), the query
    runs continuously instead.

    The batch ID is committed with the batch's writes. When Spark replays the last batch after a restart, it is
    applied only if it wasn't already committed.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, path)
        if batch_id > store.notes.get("batch_id", -1):
            with short_lived_checkpoints(batch.sparkSession), store.change(
                batch_id=batch_id
            ) as change:
                update(batch, change)

    spark = stream.sparkSession
    if "batch_id" in Store(spark, path).notes and not files.exists(
        spark, f"{path}/progress"
    ):
        raise FileNotFoundError(
            f"{path}/progress is gone, so new batches can't be told from old ones."
        )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{path}/progress"
    )
    writer.trigger(**trigger).start().awaitTermination()

    store = Store(spark, path)
    if not store.version:
        # No data has arrived yet. Apply an empty batch to create the tables so that they can be read.
        with store.change() as change:
            update(spark.createDataFrame([], stream.schema), change)
    return store
