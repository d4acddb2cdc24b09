"""Readers and writers for CSV, JSON Lines and Parquet exports that round-trip values exactly."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.sources import filesystem

# RFC 4180 quoting. Preserve whitespace: Spark's writer trims it, but it is significant in tickers.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Snappy, Spark's default, barely compresses price and feature vector columns.
# The Parquet v2 writer delta-encodes ids and running volume metrics.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Higher compression levels are much slower on numeric text for little gain.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

# Maximum number of files sampled from a directory to detect the line separator.
_MAX_SAMPLED_FILES = 32

# Fail on records with the wrong field count, which is only detected with column pruning disabled.
_STRICT_CSV_OPTIONS = {"mode": "FAILFAST", "columnPruning": False}

# Keeps each file small enough for one task to read.
_ROWS_PER_FILE = 1_000_000

# Matches the data files, markers, checksums and staging directories that Spark writes.
_EXPORT_FILES_GLOB = "{part-*,_SUCCESS,_temporary,.*.crc,.spark-staging-*,__magic*}"


class IncompleteExportError(RuntimeError):
    """Raised when an export is still being written or its write was interrupted."""


def require_success_marker(spark: SparkSession, path: str) -> None:
    """Raise ``IncompleteExportError`` if ``path`` is a directory with no ``_SUCCESS`` marker."""
    if filesystem.is_folder(spark, path) and not filesystem.exists(
        spark, f"{path}/_SUCCESS"
    ):
        raise IncompleteExportError(f"{path} has no _SUCCESS marker")


def _overwrite_writer(df: DataFrame, path: str, single_file: bool) -> DataFrameWriter:
    """Return a writer that only overwrites exports, so a mistyped path can't delete other files."""
    spark = df.sparkSession
    if filesystem.exists(spark, path) and not (
        filesystem.is_folder(spark, path)
        and filesystem.all_names_match(spark, path, _EXPORT_FILES_GLOB)
    ):
        raise FileExistsError(f"{path} exists and is not an earlier export")
    return (df.coalesce(1) if single_file else df).write.mode("overwrite")


def _save_csv(
    writer: DataFrameWriter, path: str, single_file: bool, compress: bool
) -> None:
    rows_per_file = 0 if single_file else _ROWS_PER_FILE
    writer = writer.options(**_GZIP_OPTIONS) if compress else writer
    writer.options(**CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=rows_per_file).csv(
        path
    )


def write_parquet(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a Parquet export. ``single_file`` uses one task, so it suits small reports."""
    _overwrite_writer(df, path, single_file).options(**PARQUET_OPTIONS).parquet(path)


def write_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a JSON Lines export, keeping null fields so schema inference sees every column."""
    _overwrite_writer(df, path, single_file).json(path, ignoreNullFields=False)


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, compress: bool = False
) -> None:
    """Overwrite a CSV export with headers. ``compress`` uses gzip, which all our readers accept."""
    _save_csv(_overwrite_writer(df, path, single_file), path, single_file, compress)


def append_csv(df: DataFrame, path: str, compress: bool = False) -> None:
    """Append CSV files with headers to a directory, gzipped if ``compress`` is set."""
    _save_csv(df.write.mode("append"), path, single_file=False, compress=compress)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append Parquet files, capping rows per file so that large batches can be read in parallel."""
    df.write.mode("append").option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a completed Parquet export using its stored schema."""
    require_success_marker(spark, path)
    return spark.read.parquet(path)


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a completed JSON Lines export. Without a schema, dates are read as strings."""
    require_success_marker(spark, path)
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def csv_read_options(spark: SparkSession, path: str, multiline: bool) -> dict:
    """Return CSV reader options that accept LF or CRLF line endings and reject unexpected headers.

    ``multiline`` allows line breaks in quoted values and makes files non-splittable. Those line
    breaks are preserved exactly when ``lineSep`` is set. If the sampled files yield no single
    separator, the parser detects it per file and normalizes quoted CRLFs in a CRLF file to LF.
    """
    options = {**CSV_OPTIONS, "enforceSchema": False, "multiLine": multiline}
    if not multiline:
        return options
    sampled_files = spark.read.text(path).inputFiles()[:_MAX_SAMPLED_FILES]
    headers = (filesystem.first_line(spark, file) for file in sampled_files)
    line_seps = {
        "\r\n" if header.endswith(b"\r") else "\n" for header in headers if header
    }
    return options | {"lineSep": line_seps.pop()} if len(line_seps) == 1 else options


def _read_csv(spark: SparkSession, path: str, multiline: bool, **options) -> DataFrame:
    raw_df = spark.read.options(
        **csv_read_options(spark, path, multiline), **options
    ).csv(path)
    raw_df = raw_df.toDF(*(name.strip().lower() for name in raw_df.columns))
    if "bar_id" in raw_df.columns:
        return raw_df.withColumn("bar_id", F.col("bar_id").try_cast("long"))
    return raw_df.withColumn("bar_id", F.monotonically_increasing_id())


def read_prices(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read price CSVs as string columns named by the header; cast them with ``parse_prices``.

    The read fails unless all files share a header; use ``read_price_files`` for mixed layouts.
    Lines may end in LF or CRLF. Set ``multiline`` if quoted values may contain line breaks.
    A missing ``bar_id`` column is generated on read; write out the result to keep the ids stable.
    """
    return _read_csv(spark, path, multiline)


def read_history(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a completed return history export as string columns; cast them with ``parse_history``.

    ``path`` is a directory written by the returns job or a single external CSV file. An external
    file can be arbitrarily large, so it is split on line boundaries unless ``multiline`` is set to
    allow line breaks in quoted values. A malformed record fails the read.
    """
    require_success_marker(spark, path)
    return _read_csv(
        spark,
        path,
        multiline or filesystem.is_folder(spark, path),
        **_STRICT_CSV_OPTIONS,
    )
