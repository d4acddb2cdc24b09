"""Parsing for price CSV files whose headers vary from file to file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.lookup import Lookup
from candlewick.schema import PRICE_FIELDS
from candlewick.sources.scratch import materialize

# Matches one field and its trailing comma: either quoted (inner quotes doubled) or unquoted.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_FILE_ID_PATTERN = r"/file_id=(-?[0-9]+)/[^/]+$"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def _fields(line: Column) -> Column:
    tokens = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN))
    return F.when(line.contains('"'), F.transform(tokens, _unquote)).otherwise(
        F.split(line, ",")
    )


def _field_positions(header: Column) -> Column:
    """Return a struct of each price field's zero-based index in the header, or -1 if missing."""
    fields = _fields(F.ltrim(header, F.lit(_BYTE_ORDER_MARK)))
    names = F.transform(fields, lambda name: F.lower(F.btrim(name, F.lit(' "'))))
    return F.struct(
        *((F.array_position(names, name) - 1).alias(name) for name in PRICE_FIELDS)
    )


def _extract_fields(lines: DataFrame, *extra_cols: str) -> DataFrame:
    df = lines.withColumn("fields", _fields(F.col("line")))
    return df.select(
        *extra_cols, *(F.get("fields", f"layout.{n}").alias(n) for n in PRICE_FIELDS)
    )


def parse_price_texts(files_df: DataFrame) -> DataFrame:
    """Parse like ``read_price_files``, from a DataFrame with one whole file per ``csv_text`` value.

    Each line inherits the other columns of its input row. No shuffle is required.
    """
    extra_cols = files_df.drop("csv_text").columns
    lines = F.split(F.ltrim("csv_text", F.lit(_BYTE_ORDER_MARK)), r"\r?\n|\r\z")
    numbered_lines = (
        files_df.withColumn("lines", F.filter(lines, lambda line: F.trim(line) != ""))
        .withColumn("layout", _field_positions(F.get("lines", 0)))
        .select(
            *extra_cols, "layout", F.posexplode("lines").alias("line_position", "line")
        )
    )
    return _extract_fields(
        numbered_lines.filter("line_position > 0"), *extra_cols, "line_position"
    )


def read_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` as string columns, using each file's own header.

    Spark's CSV reader applies one header to all files, so this reads raw lines, parses each file's
    first line as its header, and joins that layout to the remaining lines. Large files are split
    across tasks like any text input. Header matching ignores order and case; missing columns and
    fields are null, and unknown ones are ignored. ``line_position`` orders the lines within a file,
    and ``file_id`` comes from the file's ``file_id=<n>`` parent directory, if any.
    """
    line = F.col("line")
    # Line numbers depend on the input splits, so both consumers below must share a single scan.
    lines = materialize(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.struct(
                F.col("_metadata.file_block_start").alias("split"),
                F.monotonically_increasing_id().alias("number"),
            ).alias("line_position"),
            F.expr(
                r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
            ),
        )
        .filter(F.trim(line) != "")
    )

    headers = lines.groupBy("file").agg(
        F.min(F.struct("line_position", line)).alias("header")
    )
    layouts = headers.select(
        "file",
        F.regexp_extract("file", _FILE_ID_PATTERN, 1).try_cast("long").alias("file_id"),
        F.col("header.line_position").alias("header_position"),
        _field_positions(F.col("header.line")).alias("layout"),
    )
    lines_with_layout = Lookup(materialize(layouts), "file").onto(lines)
    data_lines = lines_with_layout.filter("line_position != header_position")
    return _extract_fields(data_lines, "file_id", "line_position")
