"""Shared helpers for corpus operators: vectorised text annotation and row keys."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from candlewick.operators.lookup import Lookup

# Small enough for a chunk's working arrays to fit in the CPU cache.
_CHUNK_BYTES = 512 * 1024

TextAnnotator = Callable[[pa.LargeStringArray], Mapping[str, Iterable]]


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.LargeStringArray]:
    """Yield consecutive chunks of about 512 KB, never splitting a text. Nulls become ``""``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // _CHUNK_BYTES)) + 1
    )
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:end].fill_null("").cast(pa.large_string())


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``, quoted to handle special characters."""
    excluded = {name.lower() for name in names}
    escaped = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [F.col(f"`{name}`") for name in escaped]


def annotate(
    df: DataFrame, annotator: TextAnnotator, schema_ddl: str, text: str = "text"
) -> DataFrame:
    """Apply ``annotator`` to each text, adding or replacing the columns in ``schema_ddl``.

    Only the text column is sent to Python, nothing is shuffled, and a task's memory scales with its
    longest text. Filtering on the new columns does not re-evaluate the UDF.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def annotate_chunk(chunk: pa.LargeStringArray) -> pa.StructArray:
        values = annotator(chunk)
        arrays = [pa.array(values[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @F.arrow_udf(schema)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [annotate_chunk(chunk) for chunk in iter_text_chunks(texts)]
        )

    new_columns = F.inline(
        F.array(annotate_udf(F.make_valid_utf8(F.col(text).cast("string"))))
    )
    return df.select(*columns_except(df, *schema.names), new_columns)


def row_key() -> Column:
    """Build a document key from its id and text hash, since ids may be null or duplicated."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def join_decisions(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Pack each document into the struct ``row`` and left-join its decision on ``row_key``.

    Texts are not shuffled as long as ``decisions_df`` is small enough to broadcast.
    """
    packed_df = docs_df.select(F.struct("*").alias("row"), row_key().alias("key"))
    return Lookup(decisions_df, "key").onto(packed_df)
