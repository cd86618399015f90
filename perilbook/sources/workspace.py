"""Shared working storage that is accessible to all executors and survives executor loss."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone
from os import PathLike, fspath
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_INCOMING = "_incoming"
_READY = "_ready"
_REPLACED = "_replaced"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def join_path(folder: str | PathLike, *parts: str) -> str:
    """Join path parts with slashes, which works for both local paths and URIs."""
    return "/".join([fspath(folder).rstrip("/"), *parts])


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="perilbook-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit, even if it raises.

    DataFrames built inside the block may read from them, so consume or write those before it exits.
    Scopes can be nested and are thread-local.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the shared folder, deleted when its scope or the application exits."""
    folder = join_path(shared_folder(spark), f"perilbook-{uuid4().hex}")
    file_system, scratch_path = _hadoop_path(spark, folder)
    file_system.mkdirs(scratch_path)
    file_system.deleteOnExit(scratch_path)
    if scope := _scope.get():
        scope.callback(file_system.cancelDeleteOnExit, scratch_path)
        scope.callback(file_system.delete, scratch_path, True)
    return folder


def resolve_output_folder(
    spark: SparkSession, output_dir: str | PathLike | None
) -> str:
    """Return ``output_dir``, or a new scratch folder if it is None."""
    return create_scratch_folder(spark) if output_dir is None else fspath(output_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and return it reloaded.

    This truncates its lineage, survives executor loss, and gives the planner accurate size stats.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession))


def materialize_with_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows (or those matching ``condition``) during the write."""
    return _write_and_reload_with_count(
        df, create_scratch_folder(df.sparkSession), condition
    )


class IterationCheckpoint:
    """A checkpoint for iterative algorithms that retains only the latest version in storage."""

    def __init__(self, spark: SparkSession):
        self._file_system, self._own_folder = _hadoop_path(
            spark, create_scratch_folder(spark)
        )
        self._latest = None

    def replace(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Write and count a new version, then delete the previous one, which ``df`` may read."""
        previous_path, self._latest = self._latest, self._own_folder.suffix(
            f"/{uuid4().hex}"
        )
        result = _write_and_reload_with_count(df, self._latest.toString())
        if previous_path is not None:
            self._file_system.delete(previous_path, True)
        return result


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a path exists, on any Hadoop-compatible file system."""
    file_system, path = _hadoop_path(spark, location)
    return file_system.exists(path)


def list_committed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that contain a ``_SUCCESS`` marker."""
    file_system, path = _hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    children = [
        status.getPath()
        for status in file_system.listStatus(path)
        if status.isDirectory()
    ]
    return sorted(
        child.getName()
        for child in children
        if file_system.exists(child.suffix("/_SUCCESS"))
    )


@contextmanager
def replacing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging path that replaces ``location`` if the block succeeds.

    Until then readers see the previous output, so the new one may be computed from it. The previous
    output is then archived under ``_replaced``, so restated figures can be audited and a wrong path
    causes no data loss. A failed write remains under ``_incoming``. Readers ignore both folders.
    """
    complete_pending_swap(spark, location)
    file_system, path = _hadoop_path(spark, location)
    staging_path = _get_sibling_path(file_system, path, _INCOMING).suffix(
        f".{generate_version_id()}"
    )
    yield staging_path.toString()
    _move(file_system, staging_path, _get_sibling_path(file_system, path, _READY))
    complete_pending_swap(spark, location)


def complete_pending_swap(spark: SparkSession, location: str) -> None:
    """Promote a fully written pending version, if any, such as one left by an interrupted swap."""
    file_system, path = _hadoop_path(spark, location)
    ready_path, archive_path = (
        _get_sibling_path(file_system, path, folder) for folder in (_READY, _REPLACED)
    )
    if file_system.exists(ready_path):
        if file_system.exists(path):
            _move(file_system, path, archive_path.suffix(f".{generate_version_id()}"))
        _move(file_system, ready_path, path)


def generate_version_id() -> str:
    """Return the current UTC timestamp in a format that is safe for file and table names."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"


def write_json_atomic(spark: SparkSession, location: str, record: object) -> None:
    """Atomically write a small value as a JSON file."""
    with replacing(spark, location) as staging_path:
        file_system, path = _hadoop_path(spark, staging_path)
        with closing(file_system.create(path)) as file:
            file.write(json.dumps(record).encode())


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a value written by ``write_json_atomic``, even mid-swap. Return None if it is absent."""
    file_system, path = _hadoop_path(spark, location)
    path = next(
        filter(
            file_system.exists,
            [path, _get_sibling_path(file_system, path, _READY), path],
        ),
        None,
    )
    if path is None:
        return None
    with closing(file_system.open(path)) as file:
        return json.loads(file.readAllBytes())


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _write_and_reload_with_count(
    df: DataFrame, folder: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    observation = Observation()
    row_count = F.count("*") if condition is None else F.count_if(condition)
    reloaded_df = _write_and_reload(
        df.observe(observation, row_count.alias("rows")), folder
    )
    return reloaded_df, observation.get["rows"]


def _get_sibling_path(file_system, path, folder: str):
    return (
        file_system.makeQualified(path)
        .getParent()
        .suffix(f"/{folder}/{path.getName()}")
    )


def _move(file_system, source, target) -> None:
    file_system.mkdirs(target.getParent())
    if not file_system.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def _hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
