"""Streaming sink that writes each micro-batch to a table exactly once.

The checkpoint is stored in the table's folder, and each table version records the ID of its last
batch. If Spark replays a committed batch after a restart, it is detected by ID and not rewritten.

Rows arrive up to six weeks late and some are dated in the future, so no job sets a watermark and
state is never evicted. State is therefore kept in RocksDB, unless the session configures another
state store provider.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.runtime import materialize, get_parallelism, session_defaults
from holdfast.sources.tables import Table

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Sink:
    """A streaming table sink. ``every`` is the trigger interval; if unset, use ``availableNow``."""

    table: Table
    every: str | None = None

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        output_mode: str,
    ) -> StreamingQuery:
        """Pass each new micro-batch to ``write_batch``, which must commit its ID as ``batch``."""

        def write_if_new(batch_df: DataFrame, batch_id: int) -> None:
            if is_new_batch(self.table, batch_id):
                write_batch(batch_df, batch_id)
            else:
                # Already committed, but the batch must still be evaluated to update the state store.
                batch_df.write.format("noop").mode("append").save()

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.table.folder.uri("_checkpoint"))
            .trigger(**trigger)
            .foreachBatch(write_if_new)
        )
        spark = df.sparkSession
        shuffle_conf = {"spark.sql.shuffle.partitions": str(get_parallelism(spark))}
        with session_defaults(spark, _ROCKSDB_STATE_CONF | shuffle_conf):
            return writer.start()

    def append(self, df: DataFrame) -> StreamingQuery:
        return self.start(
            df,
            lambda batch_df, batch_id: self.table.append(batch_df, batch=batch_id),
            "append",
        )

    def upsert(
        self,
        totals: DataFrame,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] | None = None,
        partition: Column | None = None,
    ) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregation, applying ``transform`` if given.

        Each batch is materialized before ``transform``, since a join there could otherwise skip
        evaluating it and leave the state store out of date.
        """

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            updates_df = transform(materialize(batch_df)) if transform else batch_df
            self.table.upsert(updates_df, keys, partition=partition, batch=batch_id)

        return self.start(totals, upsert_batch, "update")


def is_new_batch(table: Table, batch_id: int) -> bool:
    return batch_id > table.notes().get("batch", -1)
