"""Intermediate results, materialized in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rentroll.session import is_local
from rentroll.sources.files import Folder

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}
_COMPRESSED_PARQUET_OPTIONS = {"compression": "zstd"}
_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir``. It lasts until its scope, or else the application, ends."""
    folder = (
        Folder(spark, _get_checkpoint_dir(spark))
        / f"rentroll-{label}-{uuid.uuid4().hex}"
    )
    file_system, path = folder.locate()
    file_system.mkdirs(path)
    if scope := _current_scope.get():
        scope.callback(lambda: file_system.delete(path, True))
    else:
        file_system.deleteOnExit(path)
    return folder.qualified()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this context on exit. The job must persist its results before then."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(df: DataFrame, compress: bool = False) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    This truncates the lineage and gives the planner an accurate size. When joined to a large table, the
    result is broadcast only if it is actually small. Otherwise it is reshuffled, which lets Spark split
    skewed partitions on the other side of the join.

    The planner estimates size from bytes on disk, so data is uncompressed by default. Use ``compress``
    for large DataFrames that are never the small side of a join.
    """
    return _write_and_read_back(
        df, create_scratch_folder(df.sparkSession, "step"), compress
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], compress: bool = False
) -> DataFrame:
    """Materialize the DataFrame returned by ``compute`` and delete any intermediate results it created."""
    path = create_scratch_folder(spark, "step")
    with scratch_scope():
        return _write_and_read_back(compute(), path, compress)


def frees_its_steps(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result with compression and delete its intermediate results."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        return materialize_result(
            df.sparkSession, lambda: operator(df, *args, **kwargs), compress=True
        )

    return wrapper


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        file_system, path = Folder(
            df.sparkSession, _materialized_paths.pop(df)
        ).locate()
        file_system.delete(path, True)


def _write_and_read_back(df: DataFrame, path: str, compress: bool) -> DataFrame:
    df.write.mode("append").options(
        **(_COMPRESSED_PARQUET_OPTIONS if compress else _UNCOMPRESSED_PARQUET_OPTIONS)
    ).parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rentroll-"))
    return sc.getCheckpointDir()
