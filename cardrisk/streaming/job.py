"""Write a stream to a versioned table with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardrisk.sources.folders import Folder
from cardrisk.sources.versioned import AppendTable, UpsertTable

# State outgrows the executor heap, so use RocksDB unless the session config overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """A streaming job that stores its output table and checkpoint under ``output_dir``.

    Rows are upserted if ``keys`` is given, and appended otherwise. Each micro-batch uses its batch
    ID as the table version. On restart, Spark replays the unfinished batch with the same input, so
    a job restarted on the same folder neither loses nor duplicates rows.

    ``per_batch`` is a final transformation applied to each micro-batch. Put lookup joins there so
    that they can account for the batch's hot keys.
    """

    def __init__(
        self,
        stream: DataFrame,
        output_dir: str,
        keys: Sequence[str] = (),
        per_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ):
        folder = Folder(stream.sparkSession, str(output_dir))
        self._stream = stream
        self._per_batch = per_batch
        self._checkpoint = folder / "checkpoint"
        self.table = (
            UpsertTable(folder / "table", keys)
            if keys
            else AppendTable(folder / "table")
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"1 minute"``) or available-now."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._stream.writeStream.outputMode("update").foreachBatch(self._store)
        with _use_state_store_defaults(self._stream.sparkSession):
            return writer.trigger(**trigger).start(
                checkpointLocation=self._checkpoint.path
            )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self.start().awaitTermination()
        if self.table.versions():
            return self.table.read()
        return self._per_batch(
            self._stream.sparkSession.createDataFrame([], self._stream.schema)
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(self._per_batch(batch_df), batch_id)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults temporarily. A query copies the session config when it starts."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
