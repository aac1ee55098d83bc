"""Detect the headers of raw CSV files by reading only their first lines.

The file listing is processed as a DataFrame. Tasks read the first non-blank line of each file, and
only the distinct headers are collected to the driver.
"""

import csv
import io
import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.sources import files
from courtcast.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Each distinct header adds a branch to the query plan. More than this suggests headerless files.
MAX_HEADERS = 256


@dataclass(frozen=True)
class Header:
    """A header line, with an example file path and the number of files that share it."""

    line: str
    example: str
    n_files: int = 1

    @property
    def headings(self) -> list[str]:
        """The column names as written in the file."""
        return next(csv.reader([self.line]))

    @property
    def field_names(self) -> list[str]:
        """The column names, or positional names if any is empty, duplicated or starts with ``_``."""
        headings = self.headings
        valid_names = {
            heading.lower() for heading in headings if heading[:1] not in ("", "_")
        }
        return (
            headings
            if len(valid_names) == len(headings)
            else [f"_{i}" for i in range(len(headings))]
        )


@dataclass(frozen=True)
class Headers:
    """The distinct headers under a path, most common first.

    Attributes:
        by_file: for a folder, a materialized DataFrame mapping each ``file`` to its ``header``.
    """

    distinct: list[Header]
    by_file: DataFrame | None = None


def is_non_blank(line: Column) -> Column:
    """Return whether a line contains anything other than spaces and tabs."""
    return F.btrim(line, F.lit(" \t")) != ""


def find_headers(
    spark: SparkSession, path: str, lookup: Mapping[str, object]
) -> Headers:
    """Find the first non-blank line of each file matched by the ``lookup`` reader options."""
    if files.is_file(spark, path):
        first_row = spark.read.text(path).filter(is_non_blank(F.col("value"))).first()
        return Headers([Header(first_row.value, path)] if first_row else [])
    file_headers_df = materialize(_read_first_lines(spark, path, lookup).dropna())
    counts_df = file_headers_df.groupBy("header").agg(
        F.min("file"), F.count("*").alias("n_files")
    )
    distinct_headers = (
        counts_df.orderBy(F.desc("n_files"), "header").limit(MAX_HEADERS + 1).collect()
    )
    if len(distinct_headers) > MAX_HEADERS:
        raise ValueError(
            f"The files in {path} have more than {MAX_HEADERS} different headers"
        )
    return Headers([Header(*row) for row in distinct_headers], file_headers_df)


def _read_first_lines(
    spark: SparkSession, path: str, lookup: Mapping[str, object]
) -> DataFrame:
    try:
        file_system, root = files.locate_for_tasks(spark, path)
    except (ValueError, OSError):
        logger.warning(
            "Only Spark can open %s, so each file's first block is read twice", path
        )
        return _read_first_lines_by_scan(spark, path, lookup)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = []
            for relative_path in batch["name"].to_pylist():
                stream = file_system.open_input_stream(
                    root + relative_path, compression="detect"
                )
                with io.TextIOWrapper(stream, "utf-8-sig", errors="replace") as lines:
                    non_blank_lines = (
                        line.rstrip("\n") for line in lines if line.strip(" \t\n")
                    )
                    headers.append(next(non_blank_lines, None))
            yield pa.record_batch(
                {"file": batch["file"], "header": pa.array(headers, pa.string())}
            )

    # The content column is never selected, so binaryFile only lists the files.
    files_df = spark.read.format("binaryFile").options(**lookup).load(path)
    relative_path_col = F.substr(
        "path", F.lit(len(files.qualify_path(spark, path)) + 1)
    )
    files_df = files_df.select(
        F.col("_metadata.file_path").alias("file"), relative_path_col.alias("name")
    )
    return files_df.mapInArrow(read_headers, "file string, header string")


def _read_first_lines_by_scan(
    spark: SparkSession, path: str, lookup: Mapping[str, object]
) -> DataFrame:
    lines_df = (
        spark.read.options(**lookup).text(path).filter("_metadata.file_block_start = 0")
    )
    lines_df = lines_df.filter(is_non_blank(F.col("value"))).select(
        F.col("_metadata.file_path").alias("file"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    return lines_df.groupBy("file").agg(F.min_by("value", "place").alias("header"))
