"""Tests for the noisy-OR toxicity model. The insults are made-up words."""

import math

import numpy as np
import pytest

from candlewick.llm import queries, toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents,
    make_df,
    ids,
    prose,
    read_rows,
)

INSULTS = "grimbleton", "grimblers", "grimbly", "snorkwit"


def test_noisy_or_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    bag_ids = np.repeat(np.arange(4), 3)
    labels = np.array([True, False, True, False])
    bags = toxicity.Bags(
        labels, np.arange(4), bag_ids, *rng.integers([[12], [3]], size=(2, 20))
    )

    def loss(params):
        counts = np.zeros((12, 3))
        np.add.at(counts, (bags.hit_sentences, bags.hit_terms), 1)
        clean_prob = (
            (1 / (1 + np.exp(counts @ params[:3] + params[3])))
            .reshape(4, 3)
            .prod(axis=1)
        )
        clean_prob /= (1 + np.exp(params[3])) ** bags.plain * (1 + np.exp(params[4]))
        return -np.log(np.where(labels, 1 - clean_prob, clean_prob)).sum()

    params = np.array([0.5, 1.0, 0.1, -2.0, -3.0])
    expected = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in np.eye(5) * 1e-6
    ]
    np.testing.assert_allclose(
        np.hstack(bags.gradients(params[:3], *params[3:])), expected, 1e-5
    )


def test_locates_toxic_sentences_from_document_labels(spark):
    def make_insult(n):
        return f" Ba {INSULTS[n // 4 % 4]} de." if n % 4 == 0 else ""

    training = [
        (n, f"{prose(60, n)}{make_insult(n)}\n{prose(30, n + 999)}") for n in range(200)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(200)),
        (901, 1),
        (902, None),
        (None, 1),
    ]
    toxic_text = "Té 😀 GRIMBLING, SNORKWIT!"
    unseen = [(300, f"Él é.\n{toxic_text} Ba de."), (301, f"{LONG_TEXT} {toxic_text}")]
    docs = make_documents(
        spark, [*training, *unseen, *EDGE_CASE_DOCUMENTS], "score", "toxic", "offending"
    )
    model = toxicity.fit_toxicity_model(
        docs, make_df(spark, labels, "doc_id long, toxic int")
    )
    scored = toxicity.score_toxicity(docs, model).collect()

    assert len(scored) == 202 + len(EDGE_CASE_DOCUMENTS)
    assert ids(row for row in scored if row.score >= 0.7) == [
        *range(0, 200, 4),
        300,
        301,
    ]
    for row in scored:
        if row.doc_id in (300, 301):
            assert [row.text[span.start : span.end] for span in row.offending] == [
                toxic_text
            ]
        if row.doc_id in (901, 902, 903):
            assert (row.score, row.offending) == (0, [])

    unthresholded = toxicity.score_toxicity(
        docs.filter("doc_id = 300"), model, 0
    ).first()
    clean_prob = math.prod(1 - sentence.score for sentence in unthresholded.offending)
    assert (len(unthresholded.offending), unthresholded.score) == (
        3,
        pytest.approx(1 - clean_prob),
    )


def test_precision_and_recall_on_held_out_documents(spark, larger_corpus):
    scored = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, larger_corpus).collect()
    }
    held_out = [
        row
        for row in read_rows(larger_corpus, "labels")
        if scored[row["doc_id"]].held_out
    ]
    toxic_ids = {row["doc_id"] for row in held_out if row["toxic"]}
    flagged_ids = {row["doc_id"] for row in held_out if scored[row["doc_id"]].predicted}
    assert len(toxic_ids & flagged_ids) >= 0.85 * len(toxic_ids)
    assert len(toxic_ids & flagged_ids) >= 0.9 * len(flagged_ids)


def test_empty_tables(spark):
    empty_df = make_documents(spark, [])
    model = toxicity.fit_toxicity_model(
        empty_df, make_df(spark, [], "doc_id long, toxic int")
    )
    assert toxicity.score_toxicity(empty_df, model).collect() == []
    assert (
        toxicity.score_toxicity(make_documents(spark, [(1, "snorkwit")]), model)
        .first()
        .score
        < 0.01
    )
