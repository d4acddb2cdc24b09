"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlewick.sources.tables import table_path

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()


def words(count: int, seed) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(count: int, seed) -> str:
    """Generate ``count`` words of text, with ten words per sentence and three sentences per line."""
    tokens = words(count, seed)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


# Exceeds the chunk size used by the vectorized array code.
LONG_TEXT = prose(120_000, "long")

# Null, empty, blank and long texts, a duplicate row, a null ID, and one ID with two different texts.
EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\n"),
    (904, LONG_TEXT),
    (905, prose(40, "twice")),
    (905, prose(40, "twice")),
    (None, prose(40, "unnamed")),
    (906, prose(40, "one")),
    (906, "😀 İ ß\u00a0K \0 " + prose(40, "other")),
]


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    conflicting_columns = "row", "key", "count", "size", "label", "a.b", *extra_columns
    return df.select("*", *(F.lit("extra").alias(name) for name in conflicting_columns))


def make_documents(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string").coalesce(2), *extra_columns
    )


def to_string_array(texts: list[str]) -> pa.Array:
    return pa.array(texts, pa.large_string())


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def ids(rows) -> list:
    """Return the first field of each row (usually ``doc_id``), sorted with nulls first."""
    return sorted(
        (row[0] for row in rows), key=lambda value: (value is not None, value)
    )
