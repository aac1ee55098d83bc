"""A wrapper for a streaming query and its target table.

Logs and quotes can arrive arbitrarily late and must still be processed, so no job sets a watermark.
State therefore grows with the number of distinct keys and is stored in RocksDB instead of the heap.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from courtcast.sources.keyed import KeyedTable

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking this metric would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job with exactly-once results across restarts from the same ``checkpoint_path``.

    Attributes:
        read: returns the current contents of the target table.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(
        self, checkpoint_path: str, interval: str | None = None
    ) -> StreamingQuery:
        """Poll for files every ``interval`` or, if omitted, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer.option("checkpointLocation", checkpoint_path).trigger(
            **trigger
        )
        # A query copies the session config at startup. Values set by the user take precedence.
        conf = self.spark.conf
        unset_keys = [
            key for key in _STATE_STORE_SETTINGS if conf.get(key, None) is None
        ]
        for key in unset_keys:
            conf.set(key, _STATE_STORE_SETTINGS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                conf.unset(key)

    def catch_up(self, checkpoint_path: str) -> DataFrame:
        """Process all available files and return the target table."""
        self.start(checkpoint_path).awaitTermination()
        return self.read()


def append_to(stream_df: DataFrame, path: str) -> StreamJob:
    """Append a stream to a Parquet table. The sink's commit log ensures exactly-once output."""
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, writer, lambda: spark.read.schema(stream_df.schema).parquet(path)
    )


def upsert_into(
    stream_df: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    unique: bool = False,
) -> StreamJob:
    """Upsert each micro-batch into ``table``, applying ``transform`` first if provided.

    Spark may replay the last batch after a restart, so the upsert must be idempotent. Set ``unique``
    if the rows in each upsert have no duplicate keys.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(transform(batch_df) if transform else batch_df, unique=unique)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(stream_df.sparkSession, writer, table.read)
