"""Write streams to warehouse tables with exactly-once semantics.

Spark may replay a batch after a restart, so sinks commit the batch ID as the table's marker and
skip batches that are already committed. A stream's checkpoint is stored in the same warehouse as
its tables, and the two must be retained or deleted together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import sql_exprs
from starmart.session import configured, get_unset_options
from starmart.sources.files import Location
from starmart.sources.store import Table
from starmart.sources.warehouse import Warehouse

# Writes one micro-batch, given its DataFrame and batch ID.
Sink = Callable[[DataFrame, int], None]

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Keep state on disk instead of the heap, and checkpoint only each batch's changes.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted file system, the default checkpoint file manager spawns several processes per rename.
_MOUNTED_STORAGE_OPTIONS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
}


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return whether the batch is not yet committed to the table. Spark only ever replays the latest batch."""
    committed_id = table.mark()
    if committed_id is not None and committed_id > batch_id:
        raise RuntimeError(
            f"{table.path} holds batch {committed_id}, but the stream's checkpoint is at batch {batch_id}"
        )
    return committed_id != batch_id


def consume(stream: DataFrame, warehouse: Warehouse, name: str, sink: Sink) -> None:
    """Pass all available data to ``sink`` in micro-batches, resuming from the checkpoint for ``name``."""
    spark = warehouse.spark
    checkpoint = f"{warehouse.folder}/_checkpoints/{name}"
    options = {
        **_STATE_OPTIONS,
        **(
            _MOUNTED_STORAGE_OPTIONS if Location(spark, checkpoint).is_mounted() else {}
        ),
    }
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    with configured(spark, get_unset_options(spark, options)):
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def consume_deduplicated(
    stream: DataFrame, warehouse: Warehouse, name: str, sink: Sink
) -> None:
    """Like ``consume``, but pass each distinct row to ``sink`` only in the batch where it first appears.

    Duplicates may arrive arbitrarily late, so there is no watermark: the state holds one entry per
    distinct row, spread evenly over the shuffle partitions. Select only the columns needed.
    Unlike ``dropDuplicates``, this aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not skew a single task.
    """
    # In a stream, the current timestamp is fixed per batch and is unchanged when a batch is replayed.
    flagged_df = (
        stream.withColumn("seen_at", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(*sql_exprs("min(seen_at) = max(seen_at) AS is_new"))
    )
    aqe_options = {
        "spark.sql.adaptive.enabled": warehouse.spark.conf.get(
            "spark.sql.adaptive.enabled"
        )
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is updated only when the batch is computed, so materialize it even if the sink skips it.
        batch_df.persist()
        try:
            batch_df.write.format("noop").mode("append").save()
            # Stateful streams disable adaptive query execution, which the sink's joins need for skewed keys.
            with configured(batch_df.sparkSession, aqe_options):
                sink(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    consume(flagged_df.filter("is_new").drop("is_new"), warehouse, name, write_batch)
