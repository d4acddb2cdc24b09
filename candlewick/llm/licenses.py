"""Detect licences by the digest of their canonical text.

Canonicalisation removes case, whitespace, punctuation, list numbers, copyright lines and copyright
holder names, and maps equivalent words to one spelling. A licence therefore matches regardless of
line wrapping, comment markers or attribution, but not if any word of its terms is changed.
Digests are looked up for each full text and for each candidate passage of whole lines, which
detects headers and notices inside longer documents.
"""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.documents import annotate
from candlewick.llm.known_licenses import CATEGORIES
from candlewick.llm.words import (
    TokenizedBatch,
    matches,
    lengths_to_offsets,
    normalise_words,
    to_utf8_buffers,
)
from candlewick.operators.lookup import Lookup
from candlewick.sources.scratch import materialize

# A passage's prefix hash (the "opening" column) is its first four canonical bytes modulo this value.
_PREFIX_HASH_BUCKETS = 65_521

# Words treated as equivalent in a licence, based on the SPDX matching guidelines.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# A line of the terms can also start with "copyright", so require a symbol, year or placeholder.
_COPYRIGHT_LINE_PATTERN = (
    r"(?i)^[^\pL\pN]*(copyright[\s:]*(©|\(c\)|[\d<\[{])|©|\(c\)\s*\d{4})"
)
_RIGHTS_RESERVED_PATTERN = r"(?i)^[^\pL\pN]*all\s+rights\s+reserved[^\pL\pN]*$"
_LIST_NUMBER_PATTERN = r"^\(?\d[.)]$"

# Matches a comment marker or the end of a clause, but not an abbreviation such as "v." for version.
_BEFORE_LIST_ITEM_PATTERN = r"^[^\pL\pN]+$|\pL\pL[^\pL\pN]*[.:;]$"

# Clauses that name the copyright holder, mapped to their generic replacements.
_HOLDER_CLAUSE_REPLACEMENTS = {
    "neither the names? of NAME may be used to endorse": "no name may be used to endorse",
    "the names? of NAME may not be used to endorse": "no name may be used to endorse",
    "software is provided by NAME as is": "software is provided by the holder as is",
    "no event shall NAME be liable": "no event shall the holder be liable",
}


def _strip_holder_names(texts: pa.Array) -> pa.Array:
    candidate_mask = pa.array(matches(texts, "(?i)endorse|liable|provided"))
    candidates = texts.filter(candidate_mask)
    for clause, replacement in _HOLDER_CLAUSE_REPLACEMENTS.items():
        pattern = clause.replace(" ", r"\W+").replace("NAME", ".{1,120}?")
        candidates = pc.replace_substring_regex(
            candidates, f"(?is){pattern}", replacement
        )
    return pc.replace_with_mask(texts, candidate_mask, candidates)


def _normalise_words(vocabulary: pa.Array) -> pa.Array:
    lowercased = pc.if_else(
        pc.equal(vocabulary, "&"), "and", pc.ascii_lower(vocabulary)
    )
    normalised = normalise_words(pc.replace_substring(lowercased, "https:", "http:"))
    variant_indices = pc.index_in(
        normalised, pa.array(_SPELLING_VARIANTS.keys(), normalised.type)
    )
    return pc.coalesce(
        pa.array(_SPELLING_VARIANTS.values(), normalised.type).take(variant_indices),
        normalised,
    )


def _find_copyright_lines(batch: TokenizedBatch) -> np.ndarray:
    """Return a mask of copyright notices and any "All rights reserved" line directly below one."""
    is_notice = matches(batch.lines, _COPYRIGHT_LINE_PATTERN)
    next_lines = np.setdiff1d(np.flatnonzero(is_notice) + 1, batch.first_line)
    is_notice[
        next_lines[matches(batch.lines.take(next_lines), _RIGHTS_RESERVED_PATTERN)]
    ] = True
    return is_notice


def _find_list_numbers(batch: TokenizedBatch) -> np.ndarray:
    """Return the indices of words such as "2." that start a multi-word line or follow a clause."""
    candidates = np.flatnonzero(
        matches(batch.vocabulary, _LIST_NUMBER_PATTERN)[batch.ids]
    )
    line_indices = batch.line_of[candidates]
    starts_line = (batch.first_word[line_indices] == candidates) & (
        batch.per_line[line_indices] > 1
    )
    starts_text = (
        batch.first_word[batch.first_line[batch.text_of_line[line_indices]]]
        == candidates
    )
    follows_clause = matches(
        batch.vocabulary.take(batch.ids[candidates - 1]), _BEFORE_LIST_ITEM_PATTERN
    )
    return candidates[starts_line | (follows_clause & ~starts_text)]


def _normalise_lines(batch: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the canonical text of the whole batch and each line's byte offset into it."""
    keep_mask = ~_find_copyright_lines(batch)[batch.line_of]
    keep_mask[_find_list_numbers(batch)] = False
    data, offsets = to_utf8_buffers(
        _normalise_words(batch.vocabulary).take(batch.ids[keep_mask])
    )
    return data, offsets[lengths_to_offsets(keep_mask)[batch.first_word]]


def _hash_prefixes(canonical: np.ndarray, starts: np.ndarray) -> np.ndarray:
    first_bytes = np.pad(canonical, (0, 4))[starts[:, None] + np.arange(4)]
    return first_bytes.view(np.uint32)[:, 0] % _PREFIX_HASH_BUCKETS


def _compute_digests(
    texts: pa.Array, prefix_hashes: np.ndarray, sizes: np.ndarray
) -> dict:
    """Compute the digest of each text, and of each passage with a known prefix hash and size."""
    batch = TokenizedBatch(_strip_holder_names(texts))
    canonical, offsets = _normalise_lines(batch)
    text_offsets = offsets[batch.first_line]

    def hash_span(start: int, end: int) -> bytes:
        return hashlib.sha256(canonical[start:end]).digest()

    passage_digests = [set() for _ in range(len(texts))]
    nonempty_lines = np.flatnonzero(np.diff(offsets))
    for line in nonempty_lines[
        np.isin(_hash_prefixes(canonical, offsets[nonempty_lines]), prefix_hashes)
    ]:
        text_index, start = batch.text_of_line[line], offsets[line]
        ends = start + sizes[start + sizes <= text_offsets[text_index + 1]]
        line_ends = ends[offsets[np.searchsorted(offsets, ends)] == ends]
        passage_digests[text_index].update(hash_span(start, end) for end in line_ends)
    return {
        "digest": list(map(hash_span, text_offsets, text_offsets[1:])),
        "opening": _hash_prefixes(canonical, text_offsets[:-1]),
        "size": np.diff(text_offsets),
        "passages": list(map(sorted, passage_digests)),
    }


def _with_digests(
    df: DataFrame, prefix_hashes: Sequence = (), sizes: Sequence = ()
) -> DataFrame:
    passage_filters = np.array(prefix_hashes, np.int64), np.array(sizes, np.int64)
    schema = "digest binary, opening long, size long, passages array<binary>"
    return annotate(df, lambda texts: _compute_digests(texts, *passage_filters), schema)


def scan_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return ``(doc_id, digest, license_id, category, scope, licenses)`` for each document.

    ``catalogue`` needs ``license_id``, ``category`` and ``text`` columns. ``licenses`` lists every
    matching licence. ``license_id`` is the match whose ``scope`` is the entire document, falling
    back to the most restrictive passage match. An unknown category ranks as most restrictive, and
    ties go to the lowest id. If nothing matches, as with null or empty text, ``licenses`` is empty
    and ``license_id``, ``category`` and ``scope`` are null.

    Rows are deduplicated by id and canonical text, and a null id is treated like any other value.
    Catalogue entries with no id or no words are ignored. Texts are never truncated, other columns
    are ignored, and an empty input returns no rows.
    """
    entries = _with_digests(catalogue.select("license_id", "category", "text"))
    permissiveness = F.coalesce(
        F.array_position(F.lit(CATEGORIES[::-1]), F.col("category")), F.lit(0)
    )
    known_digests = materialize(
        entries.filter("size > 0 AND license_id IS NOT NULL")
        .groupBy(F.col("digest").alias("part"), "opening", "size")
        .agg(
            F.min(
                F.struct(permissiveness.alias("freedom"), "license_id", "category")
            ).alias("entry")
        )
        .select("part", "opening", "size", "entry.*")
    )
    # Both sets are bounded for any catalogue size: hashes by bucket count, sizes by the longest licence.
    prefix_hashes, sizes = known_digests.agg(
        F.collect_set("opening"), F.collect_set("size")
    ).first()

    candidates = _with_digests(
        docs.select("doc_id", "text"), prefix_hashes, sizes
    ).select(
        "doc_id",
        "digest",
        F.explode(F.array_append("passages", F.col("digest"))).alias("part"),
    )
    scope = F.when(F.col("part") == F.col("digest"), "document").otherwise("passage")
    rank = F.struct(scope.alias("scope"), "freedom", "license_id", "category")
    matches_by_doc = (
        Lookup(known_digests, "part").onto(candidates).groupBy("doc_id", "digest")
    )
    return matches_by_doc.agg(
        F.min(F.when(F.col("license_id").isNotNull(), rank)).alias("best"),
        F.sort_array(F.collect_set("license_id")).alias("licenses"),
    ).select(
        "doc_id",
        F.lower(F.hex("digest")).alias("digest"),
        "best.license_id",
        "best.category",
        "best.scope",
        "licenses",
    )
