"""Read and write CSV tables with a header. Strings round-trip, including newlines and padding.

A file is splittable only if none of its quoted values contains a newline. Outputs written by this
library record that, along with the header, in a manifest. Raw files are assumed to have no quoted
newlines unless ``multiline`` is set; without it, a line with an unclosed quote raises an error.
"""

import csv
import io
import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from courtcast.functions.dates import MICROSECOND_FORMAT
from courtcast.sources import files
from courtcast.sources.csv_headers import Header, Headers, find_headers, is_non_blank
from courtcast.sources.outputs import draft_writer, replace_output, require_output
from courtcast.sources.scratch import materialize

_MANIFEST_FILE = "_layout.json"
_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    **_DIALECT_OPTIONS,
    "header": True,
    "lineSep": "\n",
    "timestampFormat": MICROSECOND_FORMAT,
    # Gzipped and multiline files are not splittable, so keep each small enough for one task.
    "maxRecordsPerFile": 1_000_000,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Unquoted empty fields are always null; this sentinel keeps a quoted "" as an empty string.
_PARSE_OPTIONS = {**_DIALECT_OPTIONS, "nullValue": "\0null\0"}
_READ_OPTIONS = {**_PARSE_OPTIONS, "header": True, "mode": "FAILFAST"}
_ALL_FILES_LOOKUP = {"recursiveFileLookup": True}
_CSV_FILES_LOOKUP = {**_ALL_FILES_LOOKUP, "pathGlobFilter": "*.{csv,csv.*}"}

# A quote opens a quoted value only at the start of a field; elsewhere it is a literal character.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"[^,\r\n]*+|[^",\r\n][^,\r\n]*+)?+'
_UNCLOSED_QUOTE_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTED_FIELD_PATTERN}\z"
_RECORD_PATTERN = rf"(?=[^\r\n])(?:{_FIELD_PATTERN},)*+(?:{_OPEN_QUOTED_FIELD_PATTERN}\z|{_FIELD_PATTERN})"

# Lowercased tokens that other tools write for a missing number, date or timestamp.
_NULL_TOKENS = ("", "na", "n/a", "#n/a", "<na>", "nat", "none", "null")

# The source file and block offset of each row.
_FILE_METADATA_COLUMNS = {
    "_file": "_metadata.file_path",
    "_block": "_metadata.file_block_start",
}
_MAX_BROADCAST_FILES = 500_000


def overwrite_csv(rows: DataFrame, path: str, gzip: bool = False) -> None:
    """Overwrite the table at ``path``. Readers see the old rows until the write completes."""
    spark = rows.sparkSession
    observation = Observation()
    header_buffer = io.StringIO()
    csv.writer(header_buffer, lineterminator="", quoting=csv.QUOTE_ALL).writerow(
        rows.columns
    )
    string_cols = [
        _quote_identifier(field.name)
        for field in rows.schema
        if isinstance(field.dataType, StringType)
    ]
    newline_checks = [
        f"contains({col}, '{newline}')"
        for col in string_cols
        for newline in (r"\n", r"\r")
    ]
    observed_df = rows.observe(
        observation,
        F.expr(f"count_if({' OR '.join(newline_checks) or 'false'}) AS broken"),
    )

    def write_draft(draft_path: str) -> None:
        draft_writer(observed_df).options(
            **_WRITE_OPTIONS, **(_GZIP_OPTIONS if gzip else {})
        ).csv(draft_path)
        # In line-by-line mode, a whitespace-only row of a single-column table looks like a blank line.
        multiline = observation.get.get("broken") != 0 or len(rows.columns) == 1
        manifest = _Manifest(
            header_buffer.getvalue(), multiline, files.size(spark, draft_path)
        )
        files.write_text(spark, f"{draft_path}/{_MANIFEST_FILE}", manifest.as_json())

    replace_output(spark, path, write_draft)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    optional: Collection[str] = (),
    synonyms: Mapping[str, str] | None = None,
    row_id: str | None = None,
    from_folders: Collection[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read the columns in ``schema`` by header name, ignoring case and surrounding whitespace.

    ``path`` is a file or a folder tree. Files are unioned by name in a single scan, even if their
    headers differ. Extra columns, blank lines and empty files are skipped. A value that cannot be
    cast to its type raises an error. In raw files, non-string values may be padded or use a null
    token such as ``NA``, and integers may end in ``.0``.

    Args:
        optional: columns to fill with null when missing from a file.
        synonyms: mapping from alternative header names to schema column names.
        row_id: row ID column. If any file lacks it, it is generated for all rows, starting at 0
            and ordered by file name and line.
        from_folders: columns that fall back to a partition folder such as ``season=2023-24``.
        multiline: whether quoted values in raw files may contain newlines. Each file is then
            read by a single task, and must fit in that task's memory if the headers differ.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    wanted = _NamedColumns(
        target_schema, {*optional, row_id}, synonyms or {}, from_folders
    )
    path = require_output(spark, path)
    manifest = _Manifest.of(spark, path)
    lookup = _CSV_FILES_LOOKUP if manifest else _ALL_FILES_LOOKUP

    if manifest and manifest.describes(spark, path):
        headers = Headers([Header(manifest.header, path)])
        options = {**lookup, "multiLine": manifest.multiline}
        df = _read_with_shared_header(
            spark, path, options, *headers.distinct, replace(wanted, is_own=True)
        )
    else:
        multiline |= bool(manifest and manifest.multiline)
        df, headers = _read_raw_files(spark, path, lookup, wanted, multiline)

    if row_id and not all(
        row_id in wanted.positions(header) for header in headers.distinct
    ):
        df = _with_row_id(df, row_id)
    return df.select(*map(_quote_identifier, target_schema.names))


def read_csv_by_position(
    spark: SparkSession, path: str, names: Sequence[str]
) -> DataFrame:
    """Read the leading columns as strings named ``names``, plus each row's source ``file``.

    Files may have different headers and different numbers of trailing columns, and quoted values
    may contain newlines. A file with too few columns raises an error, as does a row that does not
    match its file's header.
    """
    wanted = _PositionalColumns(
        StructType([StructField(name, StringType()) for name in names]), (), {}, ()
    )
    df, _ = _read_raw_files(spark, path, _ALL_FILES_LOOKUP, wanted, multiline=True)
    return df.select(*map(_quote_identifier, names), F.col("_file").alias("file"))


@dataclass(frozen=True)
class _Manifest:
    """Output metadata recorded at write time, so readers do not have to infer it."""

    header: str
    multiline: bool
    n_bytes: int

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Self | None:
        text = files.read_text(spark, f"{path}/{_MANIFEST_FILE}")
        return cls(**json.loads(text)) if text else None

    def as_json(self) -> str:
        return json.dumps(asdict(self))

    def describes(self, spark: SparkSession, path: str) -> bool:
        """Return whether the manifest is still current, based only on the output's total size."""
        return files.size(spark, path) == self.n_bytes + len(self.as_json())


@dataclass(frozen=True)
class _NamedColumns:
    """Resolves schema columns against a file's header by name.

    Attributes:
        is_own: whether this library wrote the files, so Spark can parse typed values directly.
    """

    schema: StructType
    optional: Collection[str]
    synonyms: Mapping[str, str]
    from_folders: Collection[str]
    is_own: bool = False

    def positions(self, header: Header) -> dict[str, int]:
        """Map each schema column present in the header to the index of its first occurrence."""
        names = [heading.strip().lower() for heading in header.headings]
        names = [self.synonyms.get(name, name) for name in names]
        resolvable = {*names, *self.optional, *self.from_folders}
        if missing := [name for name in self.schema.names if name not in resolvable]:
            raise ValueError(f"{header.example} lacks the columns {missing}")
        return {name: names.index(name) for name in self.schema.names if name in names}

    def layout(self, header: Header) -> StructType:
        """Build a file's read schema. Unused and externally written fields are read as strings."""
        typed_positions = self.positions(header) if self.is_own else {}
        types_by_index = {
            index: self.schema[name].dataType for name, index in typed_positions.items()
        }
        fields = enumerate(header.field_names)
        return StructType(
            [
                StructField(name, types_by_index.get(index, StringType()))
                for index, name in fields
            ]
        )

    def columns(self, header: Header, record: Column | None = None) -> list[Column]:
        """Project the schema columns from the ``record`` struct if given, else from the file scan."""
        positions = self.positions(header)
        field_names = header.field_names

        def resolve_column(field: StructField) -> Column:
            if field.name in positions:
                source_name = field_names[positions[field.name]]
                value = (
                    F.col(_quote_identifier(source_name))
                    if record is None
                    else record[source_name]
                )
                return value if self.is_own else _cast_to_field_type(value, field)
            fallback = (
                _extract_partition_value(field.name)
                if field.name in self.from_folders
                else F.lit(None)
            )
            return fallback.cast(field.dataType)

        return [resolve_column(field).alias(field.name) for field in self.schema]


class _PositionalColumns(_NamedColumns):
    """Resolves schema columns to a file's leading columns by position, ignoring header names."""

    def positions(self, header: Header) -> dict[str, int]:
        names = self.schema.names
        n_columns = len(header.headings)
        if n_columns < len(names):
            raise ValueError(
                f"{header.example} has {n_columns} columns, too few for {names}"
            )
        return {name: index for index, name in enumerate(names)}


def _cast_to_field_type(text: Column, field: StructField) -> Column:
    """Cast a raw string to the field's type, failing on invalid values other than null tokens."""
    if isinstance(field.dataType, StringType):
        return text
    value = text.try_cast(field.dataType)
    if isinstance(field.dataType, IntegralType):
        value = F.coalesce(
            value, F.regexp_replace(text, r"\.0*\s*$", "").try_cast(field.dataType)
        )
    error_message = F.format_string(
        "%s has a MALFORMED %s: %s", "_file", F.lit(field.name), text
    )
    return F.coalesce(
        value,
        F.when(
            ~F.lower(F.trim(text)).isin(*_NULL_TOKENS), F.raise_error(error_message)
        ),
    )


def _read_raw_files(
    spark: SparkSession,
    path: str,
    lookup: Mapping[str, object],
    wanted: _NamedColumns,
    multiline: bool,
) -> tuple[DataFrame, Headers]:
    """Read files with unknown headers and return the parsed rows and the detected headers."""
    # List the files before detecting headers, so a newly arrived file is not read without its header.
    records_df = _read_text_records(spark, path, lookup, multiline)
    headers = find_headers(spark, path, lookup)
    if not headers.distinct:
        raise ValueError(f"{path} has no header")
    if multiline and len(headers.distinct) == 1:
        options = {**lookup, "multiLine": True}
        return (
            _read_with_shared_header(spark, path, options, *headers.distinct, wanted),
            headers,
        )
    return _parse_by_header(records_df, headers, wanted), headers


def _read_with_shared_header(
    spark: SparkSession,
    path: str,
    options: Mapping[str, object],
    header: Header,
    wanted: _NamedColumns,
) -> DataFrame:
    """Read files that share one header, which Spark validates. Unused columns are not parsed."""
    reader = spark.read.options(**_READ_OPTIONS, **options)
    uses_positional_names = header.field_names != header.headings
    df = reader.csv(path, wanted.layout(header), enforceSchema=uses_positional_names)
    return _with_file_metadata(df).select(
        *_FILE_METADATA_COLUMNS, *wanted.columns(header)
    )


def _read_text_records(
    spark: SparkSession, path: str, lookup: Mapping[str, object], multiline: bool
) -> DataFrame:
    """Read each non-blank record, including headers, unparsed into a ``record`` column."""
    text_df = _with_file_metadata(
        spark.read.options(**lookup).text(path, wholetext=multiline)
    )
    record = F.col("value")
    if multiline:
        without_bom = F.ltrim(record, F.lit("\ufeff"))
        record = F.explode(F.regexp_extract_all(without_bom, F.lit(_RECORD_PATTERN), 0))
    return text_df.select(*_FILE_METADATA_COLUMNS, record.alias("record")).filter(
        is_non_blank(F.col("record"))
    )


def _parse_by_header(
    records_df: DataFrame, headers: Headers, wanted: _NamedColumns
) -> DataFrame:
    """Parse each record once, using the header of its source file.

    Repeated header rows, as found in concatenated files, are skipped.
    """
    record, (default_header, *other_headers) = F.col("record"), headers.distinct
    file_header = F.lit(default_header.line)
    if other_headers:
        overrides_df = headers.by_file.filter(
            F.col("header") != default_header.line
        ).toDF("_file", "header")
        can_broadcast = (
            sum(header.n_files for header in other_headers) <= _MAX_BROADCAST_FILES
        )
        records_df = records_df.join(
            F.broadcast(overrides_df) if can_broadcast else overrides_df,
            "_file",
            "left",
        )
        file_header = F.coalesce("header", file_header)

    def raise_parse_error(reason: str) -> Column:
        excerpt = F.left(record, F.lit(200))
        return F.raise_error(F.format_string(f"%s has {reason}: %s", "_file", excerpt))

    def parse_record(header: Header) -> Column:
        def validate_and_project(fields: Column) -> Column:
            row = F.when(
                fields["_broken"].isNull(), F.struct(*wanted.columns(header, fields))
            )
            return row.otherwise(raise_parse_error("a MALFORMED record"))

        schema_ddl = wanted.layout(header).add("_broken", StringType()).toDDL()
        fields = F.from_csv(
            record,
            schema_ddl,
            {**_PARSE_OPTIONS, "columnNameOfCorruptRecord": "_broken"},
        )
        return F.transform(F.array(fields), validate_and_project)

    has_unclosed_quote = record.contains('"') & record.rlike(_UNCLOSED_QUOTE_PATTERN)
    row = F.when(
        has_unclosed_quote,
        raise_parse_error("an open quote; a line break in a value needs multiline"),
    )
    row = reduce(
        lambda acc, header: acc.when(file_header == header.line, parse_record(header)),
        other_headers,
        row,
    )
    data_df = records_df.filter(record != file_header)
    return data_df.select(
        *_FILE_METADATA_COLUMNS, F.inline(row.otherwise(parse_record(default_header)))
    )


def _with_row_id(rows: DataFrame, row_id: str) -> DataFrame:
    """Number rows in file order, regardless of input splits. Only per-block counts are sorted."""
    # Materialize immediately so the IDs stay stable across later passes and task retries.
    indexed_df = materialize(rows.withColumn(row_id, F.monotonically_increasing_id()))
    blocks_df = indexed_df.groupBy(*_FILE_METADATA_COLUMNS).agg(
        F.count("*").alias("rows"), F.min(row_id).alias("first")
    )
    rows_before = F.sum("rows").over(Window.orderBy(*_FILE_METADATA_COLUMNS)) - F.col(
        "rows"
    )
    offsets_df = materialize(
        blocks_df.select(
            *_FILE_METADATA_COLUMNS, (rows_before - F.col("first")).alias("_shift")
        )
    )
    return indexed_df.join(offsets_df, list(_FILE_METADATA_COLUMNS)).withColumn(
        row_id, F.col(row_id) + F.col("_shift")
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.col(source) for name, source in _FILE_METADATA_COLUMNS.items()}
    )


def _extract_partition_value(name: str) -> Column:
    """Extract the value of the innermost ``name=value`` partition folder in a row's file path."""
    encoded = F.nullif(
        F.regexp_extract("_file", f"(?i).*/{name}=([^/]+)/", 1), F.lit("")
    )
    error_message = F.format_string(
        f"%s has neither a column nor a folder for {name}", "_file"
    )
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.coalesce(decoded, F.raise_error(error_message))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
