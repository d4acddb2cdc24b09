"""Detect near-duplicate documents by comparing SimHash fingerprints (Charikar, 2002)."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components, find_local_roots
from candlewick.llm.documents import annotate, row_key, join_decisions
from candlewick.llm.vantage import find_pairs_within_radius, assign_overlapping_shards
from candlewick.operators.lookup import Lookup
from candlewick.sources.scratch import materialize

# Bit counts use one-byte counters, packed eight per uint64. A larger sum would overflow a byte.
_SUMS_PER_BYTE = 255


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Fingerprints match if their Hamming distance is at most ``max_distance``.

    ``shard_rows`` limits the distinct fingerprints searched per task and does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    shard_rows: int = 1_000_000

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise strict majority of the shingles' XXH64 hashes as a signed integer.

        Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a
        single shingle, and a text with no words returns 0.
        """
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        partial_sums = np.add.reduceat(bits, np.arange(0, len(bits), _SUMS_PER_BYTE))
        bit_counts = partial_sums.view(np.uint8).sum(axis=0)
        return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def with_fingerprints(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add a ``fingerprint`` column computed over the full text. Null text is treated as empty."""

    def fingerprint_batch(texts: pa.Array) -> dict:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return {"fingerprint": [config.fingerprint(text) for text in encoded]}

    return annotate(docs, fingerprint_batch, "fingerprint long")


def as_hex(fingerprint_col: str) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint_col)), 16, "0")


def _find_links(
    distinct_df: DataFrame, config: SimHashConfig, contract: bool
) -> DataFrame:
    """Find near-duplicate edges by shard; ``contract`` leaves one per fingerprint in each shard."""

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        fingerprints = np.unique(shard["fingerprint"].to_numpy())
        pairs = find_pairs_within_radius(fingerprints, config.max_distance)
        if contract:
            lower = find_local_roots(len(fingerprints), pairs)
            higher = np.arange(len(fingerprints))
        else:
            lower, higher = map(np.concatenate, zip(*pairs))
        return pa.table(
            {"node": fingerprints[higher], "root": fingerprints[lower]}
        ).filter(lower != higher)

    sharded_df = assign_overlapping_shards(
        distinct_df, config.max_distance, config.shard_rows
    )
    return sharded_df.groupBy("shard").applyInArrow(
        find_shard_edges, "node long, root long"
    )


def find_fingerprint_pairs(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``(lower, higher, distance)`` for each matching pair of distinct fingerprints."""
    pairs_df = _find_links(
        fingerprints.select("fingerprint").distinct(), config, contract=False
    )
    distance = F.bit_count(F.col("root").bitwiseXOR(F.col("node")))
    return (
        pairs_df.distinct()
        .select("root", "node", distance)
        .toDF("lower", "higher", "distance")
    )


def _assign_groups(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group's ``first`` row (null if singleton)."""
    hashed_df = with_fingerprints(docs.select("doc_id", "text"), config)
    hashed_df = materialize(
        hashed_df.select("doc_id", row_key().alias("key"), "fingerprint")
    )

    # Deduplicate by fingerprint so exact duplicates add no work to the following steps.
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("size")
        )
    )
    edges_df = _find_links(distinct_df, config, contract=True)
    roots_df = connected_components(edges_df).toDF("fingerprint", "root")
    members_df = roots_df.union(roots_df.select("root", "root").distinct())
    duplicates_df = materialize(
        distinct_df.join(members_df, "fingerprint", "left").filter(
            "root IS NOT NULL OR size > 1"
        )
    )
    connected_df = duplicates_df.filter("root IS NOT NULL")
    totals_df = connected_df.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    groups_df = Lookup(materialize(totals_df), "root").onto(
        connected_df.select("fingerprint", "root")
    )
    groups_df = groups_df.unionByName(duplicates_df.filter("root IS NULL")).drop("root")
    return Lookup(groups_df, "fingerprint").onto(hashed_df)


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, component_size)`` for each input row.

    ``component_id`` is the smallest ID in the connected component, and is null only if all of its
    IDs are null. Null and blank texts have fingerprint 0 and are matched normally. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    return _assign_groups(docs, config).select(
        "doc_id",
        "fingerprint",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group, preserving all columns.

    If several rows share that ID and text, only one is kept.
    """
    duplicates_df = _assign_groups(docs, config).filter(F.col("first").isNotNull())
    representative_count = F.count_if(F.col("key") == F.col("first.key")).alias(
        "decision"
    )
    decisions_df = materialize(
        duplicates_df.groupBy("key").agg(representative_count).filter("decision != 1")
    )
    joined_df = join_decisions(docs, decisions_df)
    deduplicated_df = joined_df.filter("decision IS NULL").select("row")
    if not decisions_df.filter("decision > 1").isEmpty():
        deduplicated_df = deduplicated_df.union(
            joined_df.filter("decision > 1").dropDuplicates(["key"]).select("row")
        )
    return deduplicated_df.select("row.*")
