"""Readers for the raw input tables in a data directory."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from courtcast.functions.dates import parse_instant
from courtcast.sources import files, schemas
from courtcast.sources.csv import read_csv, read_csv_by_position
from courtcast.sources.outputs import find_output
from courtcast.sources.scratch import materialize

# Per-table options for CSV files whose layout may differ from the declared schema.
_CSV_LAYOUTS = {
    "team_game_logs": {
        "row_id": "log_id",
        "from_folders": ("season", "season_type", "league_id"),
    },
    "season_ratings": {"from_folders": ("season",)},
    "scoreboard": {"row_id": "source_pos"},
    "historical_odds": {
        "row_id": "odds_id",
        "synonyms": {"date": "game_date"},
        "optional": ("moneyline_away", "home_spread", "total_line"),
    },
}
# Raw feed responses are JSON, which may span multiple lines.
_ALWAYS_MULTILINE = ("odds_responses",)
_INJURY_COLUMNS = ("player", "team", "status", "injury")


@dataclass(frozen=True)
class Tables:
    """Reads ``<folder>/<table>.parquet``, falling back to ``<table>.csv``.

    Either path may be a single file or a directory of files, which are unioned by column name.
    Seasons can therefore land separately, including in ``season=...`` partition directories, which
    support partition pruning for Parquet. A declared column missing from every file raises an
    error, and injury reports are read by column position. The live feed may also be stored as raw
    responses in ``odds_events.json``.

    Attributes:
        multiline: tables whose CSV files contain line breaks within quoted values. Unlike other
            files, these are not splittable, so each is read by a single task.
    """

    spark: SparkSession
    folder: str
    multiline: Collection[str] = ()

    def has(self, table: str) -> bool:
        """Return whether the table exists in the data directory."""
        return any(self._landed_as(table, fmt) for fmt in ("parquet", "csv", "json"))

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema; raise ``FileNotFoundError`` if it is missing."""
        schema = StructType.fromDDL(schemas.RAW_TABLES[table])
        if path := self._landed_as(table, "parquet"):
            stored_schema = self._stored_schema(table, path)
            df = self.spark.read.schema(stored_schema).parquet(path)
            return _rename_to_declared(df, stored_schema, schema)
        if path := self._landed_as(table, "csv"):
            if table == "injury_reports":
                return read_injury_csv(self.spark, path)
            multiline = table in (*self.multiline, *_ALWAYS_MULTILINE)
            layout = _CSV_LAYOUTS.get(table, {})
            return read_csv(self.spark, path, schema, multiline=multiline, **layout)
        if table == "odds_events" and (path := self._landed_as(table, "json")):
            return read_feed_json(self.spark, path)
        raise FileNotFoundError(
            f"The table {table} has not been landed in {self.folder}"
        )

    def read_or_empty(self, table: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if missing. Malformed tables still raise."""
        if self.has(table):
            return self.read(table)
        return empty_table(self.spark, schemas.RAW_TABLES[table])

    def stream(self, table: str, files_per_batch: int = 1000) -> DataFrame:
        """Read the table's Parquet files as a stream that picks up new files as they arrive.

        A backlog is split into micro-batches, so a restart reprocesses at most one of them.
        """
        schema = StructType.fromDDL(schemas.RAW_TABLES[table])
        path = f"{self.folder}/{table}.parquet"
        stored_schema = self._stored_schema(table, path)
        if files.is_file(self.spark, path):
            # The file stream source requires a directory or glob, so wrap a single file in a glob.
            path = f"{self.folder}/{{{table}.parquet}}"
        # By default, Spark skips late files with timestamps over a week older than the latest file.
        options = {"maxFileAge": "9999d", "maxFilesPerTrigger": files_per_batch}
        reader = self.spark.readStream.options(**options).schema(stored_schema)
        return _rename_to_declared(reader.parquet(path), stored_schema, schema)

    def _stored_schema(self, table: str, path: str) -> StructType:
        """Return the declared schema with the column names used in the Parquet files."""
        schema = StructType.fromDDL(schemas.RAW_TABLES[table])
        file_columns = _read_first_file_columns(self.spark, path)
        if file_columns is None:
            return schema
        names = schema.names
        if table == "injury_reports" and len(file_columns) >= len(names):
            positional = [name for name in file_columns if name != "report_date"]
            names = [
                *positional[:4],
                "report_date" if "report_date" in file_columns else positional[4],
            ]
        required = set(names) - set(_CSV_LAYOUTS.get(table, {}).get("optional", ()))
        if not required <= set(file_columns):
            merged_columns = self.spark.read.parquet(path, mergeSchema=True).columns
            if missing := sorted(required - set(map(str.lower, merged_columns))):
                raise ValueError(f"{path} lacks the columns {missing}")
        return StructType(
            [StructField(name, field.dataType) for name, field in zip(names, schema)]
        )

    def _landed_as(self, table: str, fmt: str) -> str | None:
        path = f"{self.folder}/{table}.{fmt}"
        # An empty Parquet directory reads as an empty table, whereas CSV requires a header.
        if fmt == "parquet" and files.exists(self.spark, path):
            return path
        return find_output(self.spark, path)


def read_injury_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read daily injury reports, taking the date from the last ``yyyy-MM-dd`` in each file path.

    Headers and column counts vary, so the first four columns are read by position as player, team,
    status and injury.
    """
    file_path = F.col("file")
    report_date = F.regexp_extract(file_path, r".*(\d{4}-\d{2}-\d{2})", 1).try_cast(
        "date"
    )
    date_error = F.raise_error(F.concat(F.lit("No report day in the path "), file_path))
    reports = read_csv_by_position(spark, path, _INJURY_COLUMNS)
    return reports.select(
        *_INJURY_COLUMNS, F.coalesce(report_date, date_error).alias("report_date")
    )


def read_feed_json(spark: SparkSession, path: str) -> DataFrame:
    """Read saved odds feed responses, one JSON array per file, into a DataFrame of polls.

    ``fetched_at`` is the file's modification time. ``source_pos`` follows the order within a file.
    """
    schema = StructType.fromDDL(schemas.FEED_EVENT)
    events = spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    polls = events.select(
        F.monotonically_increasing_id().alias("source_pos"),
        F.col("id").alias("event_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        parse_instant(F.col("commence_time")).alias("commence_time"),
        "home_team",
        "away_team",
        "bookmakers",
    )
    return materialize(polls)


def repartition_if_underparallelized(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key if the scan would leave at least half of the cores idle.

    Useful before expensive per-row work, such as writing text. Large tables are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if 2 * df.rdd.getNumPartitions() <= cores else df


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can recognize as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*columns).filter(F.lit(False))


def _rename_to_declared(
    df: DataFrame, stored: StructType, declared: StructType
) -> DataFrame:
    return df.selectExpr(
        *(f"`{old}` AS {new}" for old, new in zip(stored.names, declared.names))
    )


def _read_first_file_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Return the first file's lowercased column names, including partition columns.

    Reading a single Parquet footer on the driver avoids a Spark job.
    """
    first_file = next(files.iter_data_files(spark, path), None)
    if first_file is None:
        return None
    file_system, location = files.locate(spark, first_file)
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    schema = (
        reader.readFooter(file_system.getConf(), location).getFileMetaData().getSchema()
    )
    data_columns = [
        schema.getFieldName(index) for index in range(schema.getFieldCount())
    ]
    partition_columns = [
        part.partition("=")[0] for part in first_file.split("/")[:-1] if "=" in part
    ]
    return [name.lower() for name in (*data_columns, *partition_columns)]
