"""Write a stream to a table store with exactly-once semantics."""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame

from newsloom.settings import changed_setting
from newsloom.sources.scratch import scratch_scope
from newsloom.sources.store import Commit, TableStore

_LAST_BATCH_KEY = "last_batch"

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    stream_df: DataFrame,
    store: TableStore,
    apply_batch: Callable[[DataFrame, Commit], None],
    output_mode: str = "append",
    interval: str | None = None,
    state_grows: bool = False,
) -> None:
    """Call ``apply_batch`` on each micro-batch, every ``interval`` or until no input remains.

    Each batch id is committed atomically with the batch's writes, so a batch replayed after a
    restart is detected and skipped. The streaming checkpoint is kept inside the store so that the
    two stay together. The first commit creates the tables even if no data has arrived.
    With ``state_grows``, streaming state is kept in RocksDB instead of on the executor heap.
    """
    spark = store.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.note(_LAST_BATCH_KEY)
        if last_batch_id is not None and batch_id <= last_batch_id:
            # Stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark), store.commit() as commit:
            apply_batch(batch_df, commit)
            commit.note(_LAST_BATCH_KEY, batch_id)
        store.merge_recent()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.path}/_stream")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(process_batch)
    )
    with (
        changed_setting(
            spark, _STATE_STORE_PROVIDER_CONF, _ROCKSDB_STATE_STORE_PROVIDER
        )
        if state_grows
        else nullcontext()
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if store.note(_LAST_BATCH_KEY) is None:
        process_batch(spark.createDataFrame([], stream_df.schema), batch_id=-1)
