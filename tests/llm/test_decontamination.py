"""Tests for decontamination against brute-force greedy string tiling. Benchmark items are synthetic."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm import decontamination, queries
from candlewick.llm.tiling import find_greedy_tiles
from candlewick.settings import overridden
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents,
    make_df,
    ids,
    prose,
    read_rows,
    words,
)
from tests.support import LARGE_TABLE_STRATEGIES

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_tiles(pattern, text, min_length):
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        length, start, text_start = 0, 0, 0
        for i, j in (
            (i, j) for i, a in enumerate(pattern) for j, b in enumerate(text) if a == b
        ):
            n = 1
            while (
                i + n < len(pattern)
                and j + n < len(text)
                and pattern[i + n] == text[j + n]
            ):
                n += 1
            length, start, text_start = (
                (n, i, j) if n > length else (length, start, text_start)
            )
        if length < min_length:
            return tiles
        tiles.append((start, text_start, length))
        pattern[start : start + length], text[text_start : text_start + length] = [
            -1
        ] * length, [-2] * length


def reference_leaks(docs, items):
    """Map each contaminated document ID to (matched item count, best item ID, best coverage)."""

    def tokenize(text):
        tokens = re.sub(r"[^\w\s]|_", "", (text or "").casefold()).split()
        return tokens, set(zip(tokens, tokens[1:], tokens[2:], tokens[3:]))

    items, leaks = [(item_id, *tokenize(text)) for item_id, text in set(items)], {}
    for doc_id, (text, ngrams) in ((doc_id, tokenize(text)) for doc_id, text in docs):
        matches = [
            (
                -sum(length for *_, length in reference_tiles(item, text, 4))
                / len(item),
                item_id,
            )
            for item_id, item, item_ngrams in items
            if not item_ngrams.isdisjoint(ngrams)
        ]
        if matches := sorted(match for match in matches if match[0] <= -0.5):
            leaks[doc_id] = len(matches), matches[0][1], -matches[0][0]
    return leaks


def contaminated_by_doc_id(rows):
    return {row.doc_id: row[2:] for row in rows if row.contaminated}


TOKENS = st.lists(st.sampled_from([[1], [2], [3], [1, 2] * 5, [1] * 9]), max_size=10)


@settings(deadline=None)
@given(TOKENS, TOKENS, st.integers(1, 5))
def test_greedy_tiles_match_brute_force(pattern, text, min_length):
    pattern, text = sum(pattern, []), sum(text, [])
    actual = find_greedy_tiles(
        np.array(pattern, np.int64), np.array(text, np.int64), min_length
    )
    assert actual == reference_tiles(pattern, text, min_length)


def test_handles_reordered_matches_partial_matches_and_edge_cases(spark):
    item = [f"w{n}" for n in range(24)]
    text = " ".join(item)
    blocks = [" ".join(item[i : i + 4]) for i in range(0, 24, 4)]
    rows = [
        (1, f"{prose(30, 1)} {'!! '.join(item).upper()} {prose(30, 2)}"),
        (2, " and then ".join(reversed(blocks))),
        (3, " ".join(item[:12])),
        (4, " ".join(item[:11])),
        (5, " ".join(blocks[:2] * 9)),
        (6, " ".join(reversed(item))),
        (7, f"{blocks[0]} {LONG_TEXT} {blocks[5]} | {blocks[2]}"),
        (8, "too few words"),
        *EDGE_CASE_DOCUMENTS,
    ]
    items = [
        (5, text),
        (5, text),
        (4, text.title()),
        (6, None),
        (7, ""),
        (8, "too few words"),
    ]
    docs = make_documents(spark, rows, "coverage", "item_id", "seeds", "excerpt")
    benchmark = make_df(spark, [*items, (None, prose(40, "one"))], BENCHMARK_SCHEMA)
    actual = decontamination.detect_contamination(docs, benchmark).collect()
    assert ids(actual) == ids(rows)
    full, half = (2, 4, 1.0), (2, 4, 0.5)
    assert contaminated_by_doc_id(actual) == {
        1: full,
        2: full,
        3: half,
        7: half,
        906: (1, None, 1.0),
    }


def test_shared_templates_and_saturated_filter_do_not_affect_results(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", 4)
    monkeypatch.setattr(decontamination, "_ITEMS_PER_ROW", 2)
    rng = random.Random(5)
    template = words(9, "template")
    items = [template + words(rng.randint(8, 30), n) for n in range(25)]

    def make_text_from_fragments():
        fragments = [
            rng.choice(items)[rng.randint(0, 10) :][: rng.randint(3, 14)]
            for _ in range(3)
        ]
        return " gap ".join(map(" ".join, fragments))

    rows, items = [(n, make_text_from_fragments()) for n in range(80)], list(
        enumerate(map(" ".join, items))
    )
    actual = decontamination.detect_contamination(
        make_documents(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA)
    )
    expected = reference_leaks(rows, items)
    assert 10 < len(expected) < 70
    assert contaminated_by_doc_id(actual.collect()) == expected


def test_handles_skewed_item_when_benchmark_is_too_large_to_broadcast(spark):
    items = [(n, prose(20, n)) for n in range(60)]
    rows = [
        (n, f"{items[0][1]} And {' '.join(text.split()[: n % 16])}")
        for n, text in items
    ]
    with overridden(
        spark, LARGE_TABLE_STRATEGIES | {"spark.sql.shuffle.partitions": 24}
    ):
        actual = decontamination.detect_contamination(
            make_documents(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA)
        )
        leaks = contaminated_by_doc_id(actual.collect())
    assert leaks == reference_leaks(rows, items)
    assert {n_items for n_items, *_ in leaks.values()} == {1, 2}


def test_full_benchmark_dump_matches_every_item(spark):
    items = [(n, prose(20, n)) for n in range(1500)]
    dump = make_documents(spark, [(1, "\n".join(text for _, text in items))])
    actual = decontamination.detect_contamination(
        dump, make_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert actual.collect() == [(1, True, 1500, 0, 1.0)]


def test_benchmark_leaks_match_reference_on_sample_corpus(spark, sample_corpus):
    docs = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_corpus, "documents")
    ]
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_corpus, "benchmark")
    ]
    actual = queries.benchmark_leaks(spark, sample_corpus).collect()
    assert len(actual) == len(docs)
    assert contaminated_by_doc_id(actual) == reference_leaks(docs, items) != {}


def test_empty_benchmark_flags_no_documents(spark):
    docs = make_documents(spark, [(1, "a b c d")])
    actual = decontamination.detect_contamination(
        docs, make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert actual.collect() == [(1, False, 0, None, 0.0)]
