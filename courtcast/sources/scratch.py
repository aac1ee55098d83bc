"""Scratch tables stored in the shared checkpoint folder, so they survive executor loss."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from courtcast.sources import files
from courtcast.sources.outputs import draft_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder and ensure MLlib checkpointing is enabled.

    It may be unset only in local mode, where it defaults to a new folder under ``hadoop.tmp.dir``.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = _create_unique_folder(
            spark, sc._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a uniquely named shared folder that is deleted when the application exits."""
    return _create_unique_folder(spark, ensure_checkpoint_folder(spark))


def create_scratch_output_path(spark: SparkSession) -> str:
    """Return an unused output path in a new scratch folder, deleted with its drafts on exit."""
    return f"{create_scratch_folder(spark)}/output"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it.

    This truncates the lineage like ``checkpoint()``. Using Parquet also enables column pruning and
    gives the optimizer accurate size statistics. The table is kept until the application exits;
    use ``WorkingTables`` for intermediate results that can be deleted sooner.
    """
    return _write_and_read_back(df, create_scratch_folder(df.sparkSession))


class WorkingTables:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` with zstd compression and track the table for cleanup."""
        folder = create_scratch_folder(self._spark)
        table = _write_and_read_back(df, folder, compression="zstd")
        self._folders[table] = folder
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from cleanup, for use when the computation's result depends on it."""
        self._folders.pop(table, None)
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables immediately. Untracked DataFrames are ignored."""
        for table in tables:
            if folder := self._folders.pop(table, None):
                files.delete_created_path(self._spark, folder)


def _create_unique_folder(spark: SparkSession, parent: str) -> str:
    file_system, hadoop_path = files.locate(
        spark, f"{parent}/courtcast-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def _write_and_read_back(
    df: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    draft_writer(df).parquet(f"{folder}/rows", compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
