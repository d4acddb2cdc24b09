"""Tests for the quality rules and quality classifier. The low-quality texts are synthetic."""

import re
import zlib
from collections import Counter

import pytest

from candlewick.llm import quality_classifier, quality_rules, queries
from candlewick.llm.training import is_held_out
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    make_df,
    ids,
    prose,
    read_rows,
    words,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text):
    tokens = WORD_PATTERN.findall(text or "")
    lines = (text or "").split("\n")
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    non_blank_lines = [line for line in lines if WORD_PATTERN.search(line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(non_blank_lines) - len(set(non_blank_lines)),
        n_repeat_words,
        len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens),
    )


def make_menu_text(count, seed):
    return " | ".join(words(count, seed))


@pytest.fixture(scope="module")
def line_model(spark):
    return quality_rules.fit_line_model(make_documents(spark, []))


def test_rules_handle_edge_cases_and_threshold_boundaries(spark, line_model):
    repeated_prefix = "Aa bb cc dd ee one. Aa bb cc dd ee "
    rows = [
        (1, prose(9, 1)),
        (2, prose(10, 2)),
        (3, repeated_prefix + prose(39, 3)),
        (4, repeated_prefix + prose(38, 4)),
        (5, "x x x x x x\n\n \n \nline\nline\nline \nline\r\n<b>"),
        *EDGE_CASE_DOCUMENTS,
    ]
    actual = quality_rules.apply_quality_rules(
        make_documents(spark, rows, "KEPT"), line_model
    ).collect()
    assert ids(actual) == ids(rows)
    for row in actual:
        assert tuple(
            row[name] for name in BASE_METRIC_COLUMNS
        ) == reference_base_metrics(row.text)
    assert ids(row for row in actual if not row.kept) == [1, 4, 5, 901, 902, 903]


def test_filters_by_content_ratio_and_labels_ambiguous_lines_by_context(
    spark, line_model
):
    heading = "Latest from the region"
    rows = [
        (1, "\n".join([prose(30, 1), heading, prose(30, 2), make_menu_text(8, 3)])),
        (
            2,
            "\n".join(
                [make_menu_text(30, 4), heading, make_menu_text(30, 5), prose(10, 6)]
            ),
        ),
    ]
    article, index_page = quality_rules.apply_quality_rules(
        make_documents(spark, rows), line_model
    ).collect()
    assert (article.line_is_content, article.kept) == ([True, True, True, False], True)
    assert (index_page.line_is_content, index_page.kept) == (
        [False, False, False, True],
        False,
    )
    assert not index_page.base_failed


def test_rules_match_reference_on_sample_corpus(spark, sample_corpus):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(sample_corpus, "documents")
    }
    actual = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, sample_corpus).collect()
    }
    assert {n: row[1:7] for n, row in actual.items()} == {
        n: reference_base_metrics(texts[n]) for n in texts
    }
    for label in read_rows(sample_corpus, "labels"):
        row = actual[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_classifier_detects_low_quality_lines_and_weights_scores_by_length(spark):
    train_rows = [(n, prose(60, n)) for n in range(1, 60, 2)]
    train_rows += [
        (n, f"{make_menu_text(20, n)}\n{make_menu_text(20, n + 99)}")
        for n in range(0, 60, 2)
    ]
    labels = [
        *((n, n % 2) for n in range(60)),
        (901, 0),
        (902, None),
        (None, 1),
        (1, 1),
    ]
    mixed_row = (
        70,
        f"{prose(90, 70)}\n{make_menu_text(20, 71)}\n{make_menu_text(20, 72)}",
    )
    docs = make_documents(
        spark, [*train_rows, mixed_row, *EDGE_CASE_DOCUMENTS], "score", "quality"
    )
    labels = make_df(spark, labels, "doc_id long, quality int")
    model = quality_classifier.fit_quality_model(docs, labels)
    scored = quality_classifier.score_quality(docs, model).collect()
    assert ids(scored) == ids([*train_rows, mixed_row, *EDGE_CASE_DOCUMENTS])

    by_id = {row.doc_id: row for row in scored}
    assert [by_id[n].score for n in (901, 902, 903)] == [0, 0, 0]
    assert min(by_id[n].score for n in (904, 905, None)) > 0.9
    line_scores = by_id[70].line_scores
    assert [score > 0.5 for score in line_scores] == [True, True, True, False, False]
    lengths = [len(line.replace(" ", "")) for line in mixed_row[1].split("\n")]
    assert by_id[70].score == pytest.approx(
        sum(p * n for p, n in zip(line_scores, lengths)) / sum(lengths)
    )


def test_classifier_is_accurate_on_held_out_documents(spark, sample_corpus):
    scored = {
        row.doc_id: row
        for row in queries.quality_scores(spark, sample_corpus).collect()
    }
    held_out = [
        row
        for row in read_rows(sample_corpus, "labels")
        if scored[row["doc_id"]].held_out
    ]
    n_correct = sum(
        scored[row["doc_id"]].predicted == row["quality"] for row in held_out
    )
    assert n_correct >= 0.98 * len(held_out) > 100


def test_holds_out_one_third_of_ids_by_hash(spark):
    doc_ids = make_df(spark, [(n,) for n in (None, *range(-3, 30))], "doc_id long")
    for doc_id, held_out in doc_ids.select("doc_id", is_held_out()).collect():
        assert held_out == (
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1
        )


def test_handles_empty_inputs(spark, line_model):
    empty_docs = make_documents(spark, [])
    single_doc = make_documents(spark, [(1, "a")])
    empty_labels = make_df(spark, [], "doc_id long, quality int")
    model = quality_classifier.fit_quality_model(empty_docs, empty_labels)
    assert quality_classifier.score_quality(empty_docs, model).collect() == []
    assert quality_classifier.score_quality(single_doc, model).first().score == 0.5
    assert quality_rules.apply_quality_rules(empty_docs, line_model).collect() == []


def test_line_model_fits_and_labels_document_with_many_lines(spark):
    docs = make_documents(
        spark, [(1, "\n".join(words(30_000, "list"))), (2, prose(90, 2))]
    )
    actual = quality_rules.apply_quality_rules(
        docs, quality_rules.fit_line_model(docs)
    ).collect()
    assert [(len(row.line_is_content), row.kept) for row in actual] == [
        (30_000, False),
        (3, True),
    ]
