"""Shared streaming infrastructure: a landing folder source, checkpointing and an idempotent sink."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rentroll.errors import ConflictError
from rentroll.session import (
    STREAM_SETTINGS,
    is_local,
    get_max_split_bytes,
    temporary_settings,
)
from rentroll.sources.files import Folder
from rentroll.sources.inputs import stream_input
from rentroll.sources.scratch import scratch_scope
from rentroll.sources.warehouse import Table, Warehouse

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class FileStreamRunner:
    """Streams Parquet files from a landing folder into a warehouse.

    A query processes the available files and then stops, unless ``every`` sets a trigger interval such as
    ``"1 minute"``. Its checkpoint is stored in the warehouse, so a restarted query resumes where
    it stopped.

    The number of ``state_partitions`` cannot change after the first start. It defaults to the session's
    shuffle partitions, capped at the number of cores in local mode. State is stored on disk in
    RocksDB, unless the session configures another state store.
    """

    warehouse: Warehouse
    landing: str
    files_per_batch: int | None = None
    every: str | None = None
    state_partitions: int | None = None

    def read(self, table_name: str) -> DataFrame:
        """Read the landing folder as a stream of the given input table."""
        return stream_input(
            self.warehouse.spark, self.landing, table_name, self.files_per_batch
        )

    def read_in_portions(self, table_name: str) -> DataFrame:
        """Like :meth:`read`, but process a backlog in micro-batches limited to one small split per task.

        The number of state partitions is fixed, so in a single batch each task's input would grow with the backlog.
        Files are never split across batches, and ``files_per_batch`` takes precedence if it is set.
        """
        spark = self.warehouse.spark
        num_tasks = min(self._partitions(), spark.sparkContext.defaultParallelism)
        return stream_input(
            spark,
            self.landing,
            table_name,
            self.files_per_batch,
            num_tasks * get_max_split_bytes(spark),
        )

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        tables: Sequence[Table],
    ) -> StreamingQuery:
        """Start a query that passes new or updated rows to ``write_batch``, which must ignore repeated batch IDs.

        A new checkpoint restarts batch IDs at 0, and those would be mistaken for replays. So the output ``tables``
        are bound to this checkpoint, and using any other raises :class:`rentroll.errors.ConflictError`.
        """
        spark = self.warehouse.spark
        checkpoint = Folder(spark, self.warehouse.location) / "checkpoints" / name

        def read_stream_id() -> str | None:
            return (
                json.loads(checkpoint.read_text("metadata"))["id"]
                if checkpoint.has("metadata")
                else None
            )

        @scratch_scope()
        def bind_and_write_batch(batch_df: DataFrame, batch_id: int) -> None:
            for table in tables:
                table.bind_to_stream(read_stream_id())
            write_batch(batch_df, batch_id)

        if conflicting_tables := [
            table.name
            for table in tables
            if table.stream_id() not in (None, read_stream_id())
        ]:
            raise ConflictError(
                f"{conflicting_tables[0]} must be continued from the checkpoint that was at {checkpoint.path}"
            )
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
        )
        default_settings = {
            key: value
            for key, value in STREAM_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        # A query copies the session's settings when it starts, so they can be restored immediately.
        with temporary_settings(
            spark,
            {**default_settings, _SHUFFLE_PARTITIONS_KEY: str(self._partitions())},
        ):
            return writer.foreachBatch(bind_and_write_batch).start()

    def keep_table(self, name: str, stream_df: DataFrame) -> StreamingQuery:
        """Start a query that upserts each micro-batch's changed rows into a keyed table."""
        table = self.warehouse[name].create()

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.upsert(batch_df, batch_id):
                # A replayed batch must still be computed, or Spark will not advance its state.
                batch_df.write.format("noop").mode("overwrite").save()

        return self.start(name, stream_df, upsert_batch, [table])

    def _partitions(self) -> int:
        spark = self.warehouse.spark
        shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        default = (
            min(shuffle_partitions, spark.sparkContext.defaultParallelism)
            if is_local(spark)
            else shuffle_partitions
        )
        return self.state_partitions or default
