"""Detect documents that contain a benchmark item, even if it is reordered or has text inserted.

A token is a lowercased word without punctuation, and a seed is a token n-gram of the minimum tile
length. A single scan reduces each document to its *excerpt*: the tokens covered by seeds that pass
a Bloom filter of the benchmark. Only those can be part of a tile, so no match is lost, and the rest
of the corpus is never shuffled. Distinct excerpts are then joined to items on their seeds, and
pairs with enough overlap are verified by string tiling. The benchmark stays distributed and may be
of any size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.documents import annotate, row_key, join_decisions
from candlewick.llm.tiling import GAP_TOKEN, compute_coverages, compute_rolling_hashes
from candlewick.llm.words import TokenizedBatch, lengths_to_offsets, normalise_words
from candlewick.operators.lookup import Lookup
from candlewick.sources.scratch import materialize

# The Bloom filter grows with the benchmark up to this many 64-bit words (32 MB). Beyond that, more
# false positives reach the join, which is slower but does not affect the results.
_MAX_FILTER_WORDS = 2**22

# A seed sets three bits in one word, each indexed by the six hash bits at one of these offsets.
_BLOOM_BIT_SHIFTS = 40, 46, 52
_BLOOM_WORD_SHIFT = 16

# Maximum number of an excerpt's candidate items to batch into one row.
_ITEMS_PER_ROW = 1024


@dataclass(frozen=True)
class TilingConfig:
    """An item matches if tiles of ``shortest_tile`` or more tokens cover ``min_coverage`` of it.

    Items shorter than the minimum tile length are ignored, as they could match by chance.
    """

    shortest_tile: int = 4
    min_coverage: float = 0.5


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each token in a batch and the index of the text it belongs to."""
    batch = TokenizedBatch(texts)
    normalised = normalise_words(batch.vocabulary)
    hashes = map(
        xxhash.xxh3_64_intdigest, normalised.cast(pa.large_binary()).to_numpy(False)
    )
    hashes = np.fromiter(hashes, np.uint64, len(normalised)).view(np.int64)
    is_nonempty = (pc.binary_length(normalised).to_numpy() > 0)[batch.ids]
    return hashes[batch.ids[is_nonempty]], batch.text_of[is_nonempty]


def _hash_ngrams(
    tokens: np.ndarray, text_ids: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = compute_rolling_hashes(tokens, ngram_size)
    starts = np.flatnonzero(text_ids[: len(hashes)] == text_ids[ngram_size - 1 :])
    return starts, hashes[starts]


def _group_by_text(
    values: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_ids, minlength=n_texts)), values
    )


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the filter."""
    words = bloom[(seeds >> _BLOOM_WORD_SHIFT) & (len(bloom) - 1)]
    hits = np.flatnonzero((words >> ((seeds >> _BLOOM_BIT_SHIFTS[0]) & 63)) & 1)
    for shift in _BLOOM_BIT_SHIFTS[1:]:
        hits = hits[(words[hits] >> ((seeds[hits] >> shift) & 63)) & 1 == 1]
    return hits


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    n_words = min(_MAX_FILTER_WORDS, 2 ** (8 * seeds.count()).bit_length())
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    word_index = F.shiftright("seed", _BLOOM_WORD_SHIFT).bitwiseAND(n_words - 1)
    masks = (
        seeds.groupBy(word_index.alias("word"))
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(n_words, np.int64)
    bloom[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return bloom


def _content_hash(tokens: str) -> Column:
    return F.unhex(F.md5(F.col(tokens).cast("string")))


def _deduplicate_items(benchmark_df: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per distinct token sequence, with its smallest item id and its item count."""

    def tokenize_items(texts: pa.Array) -> dict:
        tokens, text_ids = _hash_tokens(texts)
        starts, seeds = _hash_ngrams(tokens, text_ids, ngram_size)
        return {
            "tokens": _group_by_text(tokens, text_ids, len(texts)),
            "seeds": _group_by_text(seeds, text_ids[starts], len(texts)),
        }

    schema_ddl = "tokens array<long>, seeds array<long>"
    items_df = annotate(
        benchmark_df.select("item_id", "text").distinct(), tokenize_items, schema_ddl
    )
    return (
        items_df.filter(F.size("seeds") > 0)
        .groupBy("tokens", "seeds")
        .agg(F.min("item_id").alias("item_id"), F.count("*").alias("n_items"))
        .withColumn("item", _content_hash("tokens"))
    )


def _build_seed_index(item_seeds_df: DataFrame, method: TilingConfig) -> DataFrame:
    """Build the inverted index ``(seed, item, credit)`` used to generate candidate pairs.

    An item can only match if the credits of the shared seeds sum to at least 1, as each seed covers
    at most ``shortest_tile`` tokens. An item's most frequent seeds, such as those of a question
    template, are assumed to match and pruned from the index, as long as they cannot reach
    ``min_coverage`` by themselves. This prevents them from joining to every item.
    """
    ngram_size = method.shortest_tile
    seed_counts_df = materialize(
        item_seeds_df.groupBy("seed").count().filter("count > 1")
    )
    seeds_df = Lookup(seed_counts_df, "seed").onto(item_seeds_df)

    # A seed that directly follows the previous one in the item covers only one more token.
    frequency_window = Window.partitionBy("item").orderBy(F.desc("count"), "position")
    is_consecutive = F.lag("position").over(frequency_window) == F.col("position") - 1
    seeds_df = seeds_df.withColumn(
        "adds", F.when(is_consecutive, 1).otherwise(ngram_size)
    )
    seeds_df = seeds_df.withColumn("covered", F.sum("adds").over(frequency_window))
    n_required = F.col("length") * method.min_coverage
    is_below_threshold = F.col("covered") / F.col("length") < method.min_coverage
    is_pruned = F.col("count").isNotNull() & is_below_threshold
    n_assumed = F.max(F.when(is_pruned, F.col("covered")).otherwise(0)).over(
        Window.partitionBy("item")
    )
    seeds_df = seeds_df.withColumn(
        "credit", ngram_size / F.greatest(n_required - n_assumed, F.lit(1))
    )
    return (
        seeds_df.filter(~is_pruned)
        .groupBy("seed", "item")
        .agg(F.sum("credit").alias("credit"))
    )


def _extract_excerpts(
    docs_df: DataFrame, bloom: np.ndarray, ngram_size: int
) -> DataFrame:
    bloom_broadcast = docs_df.sparkSession.sparkContext.broadcast(bloom)

    def extract_batch(texts: pa.Array) -> dict:
        tokens, text_ids = _hash_tokens(texts)
        starts, seeds = _hash_ngrams(tokens, text_ids, ngram_size)
        hits = _probe_bloom_filter(bloom_broadcast.value, seeds)
        starts, seeds = starts[hits], seeds[hits]
        positions = np.unique(starts[:, None] + np.arange(ngram_size))
        gaps = (
            np.flatnonzero(
                (np.diff(positions) > 1) & (np.diff(text_ids[positions]) == 0)
            )
            + 1
        )
        excerpt_text_ids = np.insert(
            text_ids[positions], gaps, text_ids[positions[gaps]]
        )
        return {
            "excerpt_tokens": _group_by_text(
                np.insert(tokens[positions], gaps, GAP_TOKEN),
                excerpt_text_ids,
                len(texts),
            ),
            "seeds": _group_by_text(seeds, text_ids[starts], len(texts)),
        }

    schema_ddl = "excerpt_tokens array<long>, seeds array<long>"
    excerpt_hash = F.when(F.size("seeds") > 0, _content_hash("excerpt_tokens"))
    return annotate(docs_df.select("doc_id", "text"), extract_batch, schema_ddl).select(
        "doc_id",
        row_key().alias("key"),
        excerpt_hash.alias("excerpt"),
        "excerpt_tokens",
        "seeds",
    )


def _verify_candidates(
    candidates_df: DataFrame, excerpts_df: DataFrame, method: TilingConfig
) -> DataFrame:
    """Return the excerpt-item pairs whose tiles reach ``min_coverage``, with their ``coverage``."""

    @F.arrow_udf("array<double>")
    def coverage_udf(items: pa.Array, texts: pa.Array) -> pa.Array:
        def compute_row_coverages(
            patterns: pa.ListScalar, text: pa.ListScalar
        ) -> list[float]:
            arrays = (pattern.values.to_numpy() for pattern in patterns)
            return list(
                compute_coverages(arrays, text.values.to_numpy(), method.shortest_tile)
            )

        return pa.array(
            map(compute_row_coverages, items, texts), pa.list_(pa.float64())
        )

    row_number = F.row_number().over(Window.partitionBy("excerpt").orderBy("item"))
    coverages = coverage_udf("items.tokens", "excerpt_tokens").alias("coverage")
    return (
        candidates_df.withColumn("row", F.ceil(row_number / _ITEMS_PER_ROW))
        .groupBy("excerpt", "row")
        .agg(F.collect_list(F.struct("item_id", "n_items", "tokens")).alias("items"))
        .join(excerpts_df, "excerpt")
        .select("excerpt", "items.item_id", "items.n_items", coverages)
        .select("excerpt", F.inline(F.arrays_zip("item_id", "n_items", "coverage")))
        .filter(F.col("coverage") >= method.min_coverage)
    )


def _flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, method: TilingConfig
) -> DataFrame:
    items_df = materialize(_deduplicate_items(benchmark_df, method.shortest_tile))
    item_seeds_df = items_df.select(
        "item",
        F.size("tokens").alias("length"),
        F.posexplode("seeds").alias("position", "seed"),
    )
    scanned_df = materialize(
        _extract_excerpts(
            docs_df, _build_bloom_filter(item_seeds_df), method.shortest_tile
        )
    )
    bloom_hits_df = scanned_df.filter("excerpt IS NOT NULL")
    excerpts_df = materialize(
        bloom_hits_df.select("excerpt", "excerpt_tokens", "seeds").distinct()
    )

    # Common phrases and widely quoted items can skew the join keys, so both joins are salted.
    seeds_df = excerpts_df.select(
        "excerpt", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    seed_matches_df = Lookup(
        materialize(_build_seed_index(item_seeds_df, method)), "seed"
    ).onto(seeds_df)
    pairs_df = materialize(
        seed_matches_df.filter("item IS NOT NULL")
        .groupBy("excerpt", "item")
        .agg(F.sum("credit").alias("credit"))
        .filter(F.round("credit", 9) >= 1)
        .drop("credit")
    )
    candidates_df = Lookup(items_df.drop("seeds"), "item").onto(pairs_df)
    best_item_id = F.min(F.struct(-F.col("coverage"), F.isnull("item_id"), "item_id"))[
        "item_id"
    ]
    matches_df = _verify_candidates(candidates_df, excerpts_df, method).groupBy(
        "excerpt"
    )
    matches_df = matches_df.agg(
        F.sum("n_items").alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    scored_df = Lookup(materialize(matches_df), "excerpt").onto(
        bloom_hits_df.select("doc_id", "key", "excerpt")
    )
    clean_df = scanned_df.filter("excerpt IS NULL").select("doc_id", "key")
    return scored_df.unionByName(clean_df, allowMissingColumns=True)


def detect_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, method: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, coverage)`` for each input row.

    ``benchmark_df`` has ``item_id`` and ``text``; its duplicate rows count once. ``n_items`` counts
    the items found in the document. ``item_id`` is the one with the highest coverage, with ties
    broken by smallest id; a clean document has a null ``item_id`` and coverage 0. Null and empty
    texts are clean. Null items, empty items and an empty benchmark match nothing. Texts are never
    truncated, other columns are ignored, and an empty input returns no rows.
    """
    return _flag_contaminated(docs_df, benchmark_df, method).select(
        "doc_id",
        F.col("coverage").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, method: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the rows of ``docs_df`` that match no benchmark item, preserving all columns."""
    contaminated_df = _flag_contaminated(docs_df, benchmark_df, method).filter(
        "coverage IS NOT NULL"
    )
    decisions_df = materialize(
        contaminated_df.select("key", F.lit(True).alias("leaked")).distinct()
    )
    return (
        join_decisions(docs_df, decisions_df).filter("leaked IS NULL").select("row.*")
    )
