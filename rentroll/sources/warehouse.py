"""Named Parquet tables under one location, with atomic commits that hide the output of failed jobs.

Each table has two slots, ``blue`` and ``green``. A rebuild writes to the inactive slot and then adds a
generation marker to it; readers use the slot with the highest generation. Appends go to a folder per batch
inside the live slot and become visible once they have a commit marker, so rewriting a batch is a no-op::

    <location>/<table>/blue/_generation-2
    <location>/<table>/blue/month=2024-01-01/part-*.parquet
    <location>/<table>/blue/_batches/batch=<id>/_committed

A table supports one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentroll.errors import MissingTableError
from rentroll.functions.dates import truncate_to_month
from rentroll.functions.grouping import post_join_group_key, window_by
from rentroll.session import get_max_split_bytes, temporary_settings
from rentroll.sources.catalog import DELETE_FLAG_COLUMN, TABLES, TableSpec
from rentroll.sources.files import Folder
from rentroll.sources.inputs import read_input, table_path
from rentroll.sources.scratch import create_scratch_folder

WHOLE_TABLE = "all"

_SLOTS = ("blue", "green")
_FEWEST_BATCHES_TO_FOLD = 16
_MOST_BATCHES_UNFOLDED = 1000
_SEQUENCE_DIGITS = 12
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
# Every open file buffers one row group.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


class Warehouse:
    """The tables of :data:`rentroll.sources.catalog.TABLES` at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    @classmethod
    def temporary(
        cls, spark: SparkSession, data_dir: str | None = None, *attached: str
    ) -> "Warehouse":
        """Create a temporary warehouse and attach the named tables from a dataset folder."""
        warehouse = cls(spark, create_scratch_folder(spark, "warehouse"))
        for name in attached:
            warehouse[name].attach(table_path(data_dir, name))
        return warehouse

    def __getitem__(self, name: str) -> "Table":
        return Table(name, TABLES[name], Folder(self.spark, self.location) / name)

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        return self[name].read()


class Table:
    """A single warehouse table."""

    def __init__(self, name: str, spec: TableSpec, folder: Folder):
        self.name = name
        self.spec = spec
        self._folder = folder
        self._spark = folder.spark

    @cached_property
    def schema(self) -> StructType:
        """The declared schema."""
        return StructType.fromDDL(self.spec.schema)

    def generation(self) -> int:
        """Return the table version, which increases on every replace, or 0 if the table does not exist."""
        return max(
            (
                int(marker.rpartition("-")[2])
                for marker in self._folder.find("*/_generation-*")
            ),
            default=0,
        )

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.generation() > 0

    def create(self) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists():
            # Skip generation 1, whose folder may contain partial output from a failed first write.
            self._publish(2)
        return self

    def attach(self, path: str) -> None:
        """Create the table from external Parquet files, which are never copied or modified."""
        if self.exists():
            raise ValueError(f"table {self.name} already exists")
        self._slot(1).write_text("_attached", Folder(self._spark, path).qualified())
        self._publish(1)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows of the table.

        ``key_filter`` filters rows by key. It runs before deduplication to the latest version of each key,
        so excluded rows are not shuffled; Spark would not push a join down that far by itself. Only upserted
        rows are deduplicated. Base rows are anti-joined against the upserted keys, and months without an
        upsert skip that join too.
        """
        key_filter = key_filter or (lambda df: df)
        batches = self.batches()
        base_df = self._read_base(self._live())
        result_df = key_filter(base_df).select(self.schema.names)
        if not batches:
            return result_df
        batches_df = self.read_batches(batches)
        delta_df = key_filter(batches_df)
        if self.spec.key:
            delta_df = self._latest_versions(delta_df)
        if self.spec.key and base_df.inputFiles():
            is_affected = (
                F.col("month").isin(list(self._batches_by_month()))
                if self._is_monthly
                else F.lit(True)
            )
            unchanged_df = result_df.filter(is_affected).join(
                batches_df, list(self.spec.key), "left_anti"
            )
            result_df = result_df.filter(~is_affected).unionByName(unchanged_df)
        return result_df.union(delta_df.select(self.schema.names))

    def replace(
        self, df: DataFrame, audit: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Atomically overwrite the table and return the rows as stored.

        ``audit`` receives the rows after they are written and before they are published. If it or the
        write raises, the table is left unchanged.
        """
        generation = self.generation() + 1
        self._write(self._conform(df), self._slot(generation))
        stored_df = self._read_base(self._slot(generation))
        if audit:
            audit(stored_df)
        self._publish(generation)
        return stored_df

    def rewrite(self, df: DataFrame, changed_months: Iterable[date] = ()) -> None:
        """Overwrite the table, preserving its history. ``df`` may differ from it only in ``changed_months``.

        Unlike :meth:`replace`, other months keep their change counters and named batches still count as stored.
        """
        named_batches = [
            batch
            for batch in self.batches()
            if not (batch.isdigit() and len(batch) == _SEQUENCE_DIGITS)
        ]
        change_counts = Counter(self.change_marks()) + Counter(map(str, changed_months))
        history = {
            "marks": change_counts,
            "batches": self._past()["batches"] + named_batches,
        }
        next_slot = self._slot(self.generation() + 1)
        self.replace(
            df, audit=lambda _: next_slot.write_text("_past", json.dumps(history))
        )

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Mapping[str, object]]
    ) -> None:
        """Overwrite the given partitions, each identified by the values of its leading partition columns."""
        live_slot = self._live()
        if self.batches() or live_slot.has("_attached"):
            raise ValueError(
                f"table {self.name} has rows outside its partition folders"
            )
        old_file_by_partition = {}
        for values in partitions:
            pattern = "/".join(
                f"{column}={values.get(column, '*')}"
                for column in self.spec.partition_by
            )
            old_file_by_partition |= {
                file.rpartition("/")[0]: file
                for file in live_slot.find(f"{pattern}/*.parquet")
            }
        df = self._conform(df)
        self._write(df, live_slot, overwrite="dynamic")
        # Dynamic overwrite skips partitions that receive no new rows, so clear those explicitly.
        for partition, old_file in old_file_by_partition.items():
            if live_slot.has(old_file):
                df.drop(*self.spec.partition_by).limit(0).write.parquet(
                    (live_slot / partition).path, mode="overwrite"
                )

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Append rows as a named batch. Does nothing if the batch is already stored."""
        if not self.create().has_stored(batch_name):
            self._commit(self._conform(df), batch_name)

    def append_next(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch unless it is a replay of the latest one, and return its rows as stored."""
        self._commit_next(self._conform(df), batch_id)
        return self.read_batches([_format_batch_name(batch_id)])

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Insert or update rows by key, and delete those whose optional ``removed`` column is true.

        Only the given rows are written. Repeating the latest ``batch_id``, as a restarted stream does,
        is a no-op and returns false.
        """
        delete_flag = (
            DELETE_FLAG_COLUMN
            if DELETE_FLAG_COLUMN in df.columns
            else f"false AS {DELETE_FLAG_COLUMN}"
        )
        return self._commit_next(self._conform(df, delete_flag), batch_id)

    def change_marks(self) -> dict[str, int]:
        """Return counters that increase when rows change: one for ``WHOLE_TABLE`` and one per month written by batches.

        Compaction changes no rows, so it does not affect the counters.
        """
        return dict(Counter(self._past()["marks"]) + self._batches_by_month())

    def has_stored(self, batch_name: str) -> bool:
        """Return whether a batch with this name was appended since the table was last replaced."""
        return batch_name in self.batches() or batch_name in self._past()["batches"]

    def stream_id(self) -> str | None:
        """Return the ID of the stream whose batch IDs the table tracks, if any."""
        return (
            self._folder.read_text("_stream") or None
            if self._folder.has("_stream")
            else None
        )

    def bind_to_stream(self, stream_id: str) -> None:
        """Record which stream writes to the table, unless one is already recorded."""
        if not self.stream_id():
            self._folder.write_text("_stream", stream_id)

    def batches(self) -> list[str]:
        """List the batches committed since the table was last replaced or rewritten."""
        markers = (self._live() / "_batches").find("batch=*/_committed")
        return [
            marker.removeprefix("batch=").removesuffix("/_committed")
            for marker in markers
        ]

    def read_batches(self, batches: Iterable[str]) -> DataFrame:
        """Return the rows written by the given batches, with a ``batch`` column."""
        folder = self._live() / "_batches"
        metadata_ddl = (
            f"{DELETE_FLAG_COLUMN} boolean, batch string"
            if self.spec.key
            else "batch string"
        )
        reader = self._spark.read.schema(f"{self.spec.schema}, {metadata_ddl}").option(
            "basePath", folder.path
        )
        return reader.parquet(*[f"{folder.path}/batch={batch}" for batch in batches])

    def add_note(self, note: str) -> None:
        """Add a short metadata note to the table. Notes persist until the table is replaced."""
        self._live().write_text(f"_notes/{note}")

    def notes(self) -> set[str]:
        """Return the notes added since the table was last replaced."""
        return set((self._live() / "_notes").find("*"))

    @property
    def _is_monthly(self) -> bool:
        return self.spec.partition_by == ("month",)

    def _latest_versions(self, upserts_df: DataFrame) -> DataFrame:
        """Return the row from the latest batch for each key, excluding keys which that batch deleted.

        Keys are unique within a batch, so sorting before the shuffle would eliminate almost nothing. The rows are
        repartitioned first, into more than the default number of shuffle partitions if the batches are too large.
        """
        keys = (*self.spec.partition_by, post_join_group_key(*self.spec.key))
        num_partitions = (self._live() / "_batches").size() // get_max_split_bytes(
            self._spark
        ) + 1
        shuffle_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned_df = (
            upserts_df.repartition(num_partitions, *keys)
            if num_partitions > shuffle_partitions
            else upserts_df.repartition(*keys)
        )
        ranked_df = partitioned_df.withColumn(
            "age", F.row_number().over(window_by(*keys).orderBy(F.desc("batch")))
        )
        return ranked_df.filter(
            (F.col("age") == 1) & ~F.col(DELETE_FLAG_COLUMN).eqNullSafe(True)
        )

    def _past(self) -> dict:
        live_slot = self._live()
        default_history = {"marks": {WHOLE_TABLE: self.generation()}, "batches": []}
        return (
            json.loads(live_slot.read_text("_past"))
            if live_slot.has("_past")
            else default_history
        )

    def _batches_by_month(self) -> Counter[str]:
        committed = {f"batch={batch}" for batch in self.batches()}
        batch_months = (
            path.split("/month=")
            for path in (self._live() / "_batches").find("batch=*/month=*")
        )
        return Counter(month for batch, month in batch_months if batch in committed)

    def _commit_next(self, df: DataFrame, batch_id: int | None) -> bool:
        """Commit a numbered batch, first compacting earlier ones if they exceed the base data in size or are too many.

        Compacting first means the latest batch, the only one a stream can replay, is always kept for replay detection.
        """
        committed_ids = [int(batch) for batch in self.create().batches()]
        if batch_id is None:
            batch_id = max(committed_ids, default=-1) + 1
        if batch_id in committed_ids:
            return False
        live_slot = self._live()
        batches_exceed_base = (
            len(committed_ids) >= _FEWEST_BATCHES_TO_FOLD
            and 2 * (live_slot / "_batches").size() >= live_slot.size()
        )
        if batches_exceed_base or len(committed_ids) >= _MOST_BATCHES_UNFOLDED:
            self.rewrite(self.read())
        self._commit(df, _format_batch_name(batch_id))
        return True

    def _slot(self, generation: int) -> Folder:
        return self._folder / _SLOTS[generation % 2]

    def _live(self) -> Folder:
        generation = self.generation()
        if not generation:
            raise MissingTableError(
                f"there is no table {self.name} at {self._folder.path}"
            )
        return self._slot(generation)

    def _publish(self, generation: int) -> None:
        self._slot(generation).write_text(f"_generation-{generation}", self.spec.schema)

    def _commit(self, df: DataFrame, batch_name: str) -> None:
        if not batch_name.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"a batch name holds only letters, digits, '-' and '_', not {batch_name!r}"
            )
        folder = self._live() / f"_batches/batch={batch_name}"
        self._write(df, folder)
        folder.write_text("_committed")

    def _read_base(self, slot: Folder) -> DataFrame:
        if slot.has("_attached"):
            return self._conform(
                read_input(self._spark, slot.read_text("_attached"), self.name)
            )
        return (
            self._spark.read.schema(self.spec.schema)
            .parquet(slot.path)
            .selectExpr(*self.schema.names)
        )

    def _write(self, df: DataFrame, folder: Folder, overwrite: str = "static") -> None:
        write_partitioned(
            df,
            folder.path,
            self.spec.partition_by,
            "overwrite",
            partitionOverwriteMode=overwrite,
        )

    def _conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select and cast columns to match the declared schema. Only optional columns may be missing."""
        missing_columns = set(self.spec.optional).difference(df.columns)
        if self.spec.month_from:
            df = df.withColumn("month", truncate_to_month(self.spec.month_from))
        types = {field.name: field.dataType.simpleString() for field in self.schema}
        cast_exprs = [
            f"CAST({'NULL' if name in missing_columns else name} AS {dtype}) AS {name}"
            for name, dtype in types.items()
        ]
        return df.selectExpr(*cast_exprs, *extra_exprs)


def write_partitioned(
    df: DataFrame, path: str, by: Iterable[str], mode: str = "error", **options: str
) -> None:
    """Write Parquet partitioned by the ``by`` columns.

    Each task keeps one file open per partition instead of sorting its rows, and sorts only if there are too many.
    """
    with temporary_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        df.write.mode(mode).options(**_PARQUET_OPTIONS, **options).partitionBy(
            *by
        ).parquet(path)


def _format_batch_name(batch_id: int) -> str:
    return str(batch_id).zfill(_SEQUENCE_DIGITS)
