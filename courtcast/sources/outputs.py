"""Overwrite outputs by swapping whole folders, so readers never see a partial write.

The new output is written to a hidden draft folder next to the old one. It is then committed with
at most three renames, regardless of its file count:

1. The draft is staged as ``_<name>.next``. Readers still see the old output.
2. The old output is archived to ``_superseded/<name>/<time>``. This library now reads
   ``_<name>.next``, while other tools find nothing at the path.
3. ``_<name>.next`` is renamed to the output path.

If a job fails at any step, readers still resolve exactly one complete output. They never modify
anything; the next writer finishes an interrupted swap. Superseded outputs are never deleted.
"""

import re
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from courtcast.sources import files

SUPERSEDED = "_superseded"

_SUCCESS_MARKER = "_SUCCESS"
_OUTPUT_FILE_PATTERN = re.compile(r"part-.*|.*\.(csv|parquet)")
# Drafts have no readers, so tasks can safely commit their own files. With the default committer,
# the driver would move them one by one at the end of the job.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def replace_output(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Replace the entire file or folder at ``path`` with a new folder written by ``write_fn``.

    Supports one writer at a time, which needs write access to the parent folder. A folder that has
    no ``_SUCCESS`` marker and contains non-table files is treated as a mistyped path: it is left
    untouched and ``FileExistsError`` is raised.
    """
    path = files.qualify_path(spark, path)
    staged_path = _sibling_path(path, "next")
    if files.exists(spark, staged_path):
        _swap_in_staged_output(spark, staged_path, path)
    _require_replaceable(spark, path)

    draft_path = _sibling_path(path, f"draft-{uuid.uuid4().hex}")
    try:
        write_fn(draft_path)
        if not files.exists(spark, f"{draft_path}/{_SUCCESS_MARKER}"):
            files.touch(spark, f"{draft_path}/{_SUCCESS_MARKER}")
    except BaseException:
        files.delete_created_path(spark, draft_path)
        raise
    files.move(spark, draft_path, staged_path)
    _swap_in_staged_output(spark, staged_path, path)


def draft_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer using the v2 committer, for new folders that are not read until complete."""
    return rows.write.options(**_COMMITTER_V2_OPTIONS)


def overwrite_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it."""
    replace_output(rows.sparkSession, path, draft_writer(rows).parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def find_output(spark: SparkSession, path: str) -> str | None:
    """Locate the complete output: ``path``, its staged path during a swap, or None if missing."""
    if files.exists(spark, path):
        return path if files.has_data_files(spark, path) else None
    # A concurrent swap may finish between existence checks, so recheck the output path last.
    candidates = _sibling_path(files.qualify_path(spark, path), "next"), path
    return next(
        (candidate for candidate in candidates if files.exists(spark, candidate)), None
    )


def has_output(spark: SparkSession, path: str) -> bool:
    """Return whether a complete output exists for ``path``."""
    return find_output(spark, path) is not None


def require_output(spark: SparkSession, path: str) -> str:
    """Like ``find_output``, but raise ``FileNotFoundError`` if no complete output exists."""
    if output_path := find_output(spark, path):
        return output_path
    raise FileNotFoundError(f"Nothing complete is stored at {path}")


def _sibling_path(path: str, suffix: str) -> str:
    parent, _, name = path.rpartition("/")
    return f"{parent}/_{name}.{suffix}"


def _swap_in_staged_output(spark: SparkSession, staged_path: str, path: str) -> None:
    if files.exists(spark, path):
        parent, _, name = path.rpartition("/")
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}"
        files.move(spark, path, f"{parent}/{SUPERSEDED}/{name}/{version}")
    files.move(spark, staged_path, path)


def _require_replaceable(spark: SparkSession, path: str) -> None:
    if not files.is_folder(spark, path) or files.exists(
        spark, f"{path}/{_SUCCESS_MARKER}"
    ):
        return
    for file in files.iter_data_files(spark, path):
        if not _OUTPUT_FILE_PATTERN.fullmatch(file.rpartition("/")[2]):
            raise FileExistsError(
                f"{path} is not an output to replace: it holds {file}"
            )
