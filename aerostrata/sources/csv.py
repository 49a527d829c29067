"""Strict parsing of delivered CSV files against a declared schema.

Spark's CSV source is too permissive for a load that must reject invalid files: it skips blank lines, repairs stray
quotes, reads ``1e3`` as a decimal and does not report which field failed. The files are therefore read as
splittable text, and each line is split, cast and validated with built-in expressions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from aerostrata import schema
from aerostrata.functions.times import timestamp_literal
from aerostrata.sources.tables import Field, TableSpec, sql_text

_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


@dataclass(frozen=True)
class TimeFormat:
    """A timestamp format: a regex for the whole field and a replacement that converts it to ISO 8601."""

    name: str
    pattern: str
    iso: str


_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"
# dd.MM.yyyy HH:mm, yyyy-MM-dd HH:mm and yyyy-MM-ddTHH:mm, each with optional seconds.
DAY_FIRST = TimeFormat(
    "day_first",
    rf"([0-9]{{2}})\.([0-9]{{2}})\.({_YEAR_PATTERN}) ({_TIME_PATTERN})",
    "$3-$2-$1 $4",
)
ISO = TimeFormat(
    "iso", f"({_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}) ({_TIME_PATTERN})", "$1 $2"
)
ISO_T = TimeFormat(
    "iso_t", f"({_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}})T({_TIME_PATTERN})", "$1 $2"
)
TIME_FORMATS = {fmt.name: fmt for fmt in (DAY_FIRST, ISO, ISO_T)}


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition: its fields in file order, its raw target table and its staging table."""

    name: str
    delimiter: str
    fields: tuple[Field, ...]
    raw: TableSpec
    staging: TableSpec
    time_formats: Sequence[TimeFormat] = (DAY_FIRST,)

    @property
    def columns(self) -> list[str]:
        """The field names in file order."""
        return [field.name for field in self.fields]


# Column order in a flight file, which differs from the raw table's.
_FLIGHT_FILE_ORDER = (
    "year",
    "quarter",
    "month",
    "flight_date",
    "reporting_airline",
    "tail_number",
    "flight_number",
    "origin",
    "dest",
    "crs_dep_time",
    "dep_time",
    "dep_delay_minutes",
    "cancelled",
    "cancellation_code",
    "air_time",
    "distance",
    "weather_delay",
)
FLIGHT_FEED = Feed(
    name="flights",
    delimiter=",",
    fields=tuple(
        sorted(
            schema.FLIGHT_FIELDS, key=lambda field: _FLIGHT_FILE_ORDER.index(field.name)
        )
    ),
    raw=schema.SRC_FLIGHTS,
    staging=schema.STAGING_FLIGHTS,
)
WEATHER_FEED = Feed(
    name="weather",
    delimiter=";",
    fields=tuple(field for field in schema.WEATHER_FIELDS if field.name != "icao_code"),
    raw=schema.SRC_WEATHER,
    staging=schema.STAGING_WEATHER,
)
FEEDS = (FLIGHT_FEED, WEATHER_FEED)


# File metadata that is available from a listing, without reading the contents.
_FILE_METADATA_EXPRS = (
    "_metadata.file_path AS path",
    "concat(unix_millis(_metadata.file_modification_time), '/', _metadata.file_size) AS listed_as",
)


@dataclass(frozen=True)
class Delivery:
    """A batch of files to load. Each starts with a header line; ``paths`` may be files, directories or globs.

    A file is identified by its path and a fingerprint of its modification time and size, so new content under an
    existing name counts as a new delivery. Its delivery time defaults to the job's current time and its station to
    ``station``. If ``line_end`` is not set, LF, CR and CRLF are all treated as line separators.

    A ``manifest`` can override this metadata for files stored one per directory. Its columns are ``folder`` (the
    directory name), ``file_name``, ``delivered_ts``, ``station``, ``first_line`` and, optionally, ``fingerprint``.
    A large file may arrive in parts that share a ``file_name``; ``first_line`` is the line number of a part's first
    data line within the full file.
    """

    paths: Sequence[str]
    manifest: DataFrame | None = None
    station: str | None = None
    line_end: str | None = None

    @property
    def read_options(self) -> dict[str, str]:
        """Options for Spark's text source."""
        return {
            "recursiveFileLookup": "true",
            **({"lineSep": self.line_end} if self.line_end else {}),
        }

    def listing(self, spark: SparkSession) -> DataFrame:
        """Return one row per non-empty file with the metadata from :meth:`describe`. No file is opened."""
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(list(self.paths))
        )
        return self.describe(files_df.selectExpr(*_FILE_METADATA_EXPRS).distinct())

    def lines(
        self, spark: SparkSession, include_paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the lines of all files, or only the listed ``include_paths``, and apply :func:`with_file_metadata`.

        Spark pushes the path filter down to its file listing, so excluded files are not opened.
        """
        text_df = spark.read.options(**self.read_options).text(list(self.paths))
        return with_file_metadata(
            text_df.filter(
                f"_metadata.file_path IN ({', '.join(map(sql_text, include_paths))})"
            )
            if include_paths
            else text_df
        )

    def describe(self, files_df: DataFrame) -> DataFrame:
        """Add ``file_name``, ``fingerprint``, ``first_line``, ``delivered_ts`` and ``station`` to a file listing."""
        defaults = {
            "file_name": F.col("path"),
            "fingerprint": F.col("listed_as"),
            "first_line": lit(2).cast("bigint"),
            "delivered_ts": timestamp_literal(None),
            "station": lit(self.station).cast("string"),
        }
        if self.manifest is None:
            return files_df.withColumns(defaults)
        # The path is a URI, so plus signs must not be decoded as spaces.
        folder = expr("url_decode(replace(split_part(path, '/', -2), '+', '%2B'))")
        metadata_df = files_df.withColumn("folder", folder).join(
            self.manifest, "folder", "left"
        )
        overrides = {
            name: coalesce(name, defaults[name])
            for name in self.manifest.columns
            if name in defaults
        }
        metadata_df = metadata_df.withColumns(defaults | overrides)
        if "fingerprint" in overrides:
            return metadata_df
        return metadata_df.withColumn(
            "fingerprint", F.max("listed_as").over(Window.partitionBy("file_name"))
        )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a text source with its file metadata and the starting byte offset of its ``split``."""
    return text_df.selectExpr(
        "value AS line_text",
        *_FILE_METADATA_EXPRS,
        "_metadata.file_block_start AS split",
    )


def _unquote_sql(token: str) -> str:
    """Build SQL that unquotes a CSV field. An empty field becomes null if unquoted and an empty string if quoted."""
    unquoted = f"""replace(substring({token}, 2, length({token}) - 2), '""', '"')"""
    return f"""CASE WHEN startswith({token}, '"') THEN {unquoted} WHEN {token} <> '' THEN {token} END"""


def _time_format_case_sql(
    text_col: str,
    formats: Sequence[TimeFormat],
    build_result: Callable[[TimeFormat, str], str],
) -> str:
    patterns = {fmt: sql_text(rf"^(?:{fmt.pattern})\z") for fmt in formats}
    return f"CASE {' '.join(f'WHEN {text_col} RLIKE {p} THEN {build_result(fmt, p)}' for fmt, p in patterns.items())} END"


def _cast_field_sql(field: Field, text_col: str, formats: Sequence[TimeFormat]) -> str:
    if field.type == "string":
        return text_col
    if field.type == "timestamp_ntz":
        iso = _time_format_case_sql(
            text_col,
            formats,
            lambda fmt, pattern: f"regexp_replace({text_col}, {pattern}, {sql_text(fmt.iso)})",
        )
        return f"try_cast({iso} AS {field.type})"
    number_pattern = (
        _DECIMAL_PATTERN if field.type.startswith("decimal") else _INTEGER_PATTERN
    )
    return f"IF({text_col} RLIKE {sql_text(number_pattern)}, try_cast({text_col} AS {field.type}), NULL)"


def _parse_error_cases(field: Field, text_col: str) -> list[str]:
    error_conditions = {}
    if field.required:
        error_conditions["missing"] = f"{text_col} IS NULL"
    if field.type != "string":
        error_conditions["type"] = f"{text_col} IS NOT NULL AND {field.name} IS NULL"
    if field.width:
        error_conditions["width"] = f"length({text_col}) > {field.width}"
    return [
        f"WHEN {condition} THEN '{reason} {field.name}'"
        for reason, condition in error_conditions.items()
    ]


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``line_text`` into the feed's typed columns, adding the ``reason`` and ``field_name`` of the first error.

    The reason is null for a valid line. Otherwise it is ``shape`` (wrong field count or malformed quoting),
    ``missing`` (required value absent), ``type`` (unparseable or out-of-range number or timestamp) or ``width``
    (string too long). Values are not trimmed, and excess decimal places are rounded half away from zero.
    ``time_form`` is the name of the feed's first time format that matches the line's first timestamp field.
    """
    delimiter = sql_text(feed.delimiter)
    escaped_delimiter = re.escape(feed.delimiter)
    token_pattern = sql_text(
        rf'\G({_QUOTED_PATTERN}|[^"{escaped_delimiter}]*+){escaped_delimiter}'
    )
    text_cols = {field: f"_{field.name}_text" for field in feed.fields}
    error_cases = " ".join(
        case
        for field, col in text_cols.items()
        for case in _parse_error_cases(field, col)
    )
    formats = feed.time_formats
    time_cols = [
        col for field, col in text_cols.items() if field.type == "timestamp_ntz"
    ]
    time_format_exprs = [
        _time_format_case_sql(col, formats, lambda fmt, _: sql_text(fmt.name))
        + " time_form"
        for col in time_cols[:1]
    ]
    return (
        lines_df.selectExpr(
            "*",
            f"regexp_extract_all(concat(line_text, {delimiter}), {token_pattern}) AS _pieces",
        )
        .selectExpr(
            "*",
            f"size(_pieces) = {len(text_cols)} AND concat_ws({delimiter}, _pieces) = line_text AS _well_formed",
            *[
                f"{_unquote_sql(f'get(_pieces, {index})')} AS {col}"
                for index, col in enumerate(text_cols.values())
            ],
        )
        .selectExpr(
            "*",
            *[
                f"{_cast_field_sql(field, col, formats)} AS {field.name}"
                for field, col in text_cols.items()
            ],
        )
        # Emit the error from a generator so that downstream filters do not recompute it.
        .selectExpr(
            "*",
            f"explode(array(CASE WHEN NOT _well_formed THEN 'shape' {error_cases} END)) AS _fault",
        )
        .selectExpr(
            *lines_df.columns,
            *feed.columns,
            *time_format_exprs,
            "split_part(_fault, ' ', 1) AS reason",
            "nullif(split_part(_fault, ' ', 2), '') AS field_name",
        )
    )
