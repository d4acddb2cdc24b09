"""Tests for the secret scanner. All credentials here are fake and grant no access."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm import queries, secret_scan
from candlewick.llm.char_cnn import CharCnn
from candlewick.llm.secret_examples import (
    generate_synthetic_findings,
    build_synthetic_training_set,
)
from candlewick.llm.secret_scan import BASE_KINDS, Excerpt
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents,
    make_df,
    ids,
    prose,
    read_rows,
    to_string_array,
    words,
)

KEYWORD_PATTERN = "(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    rf"""(?ai){KEYWORD_PATTERN}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
TOKEN = "ghp_" + "Zx81QmPa7LrT0vKe5NcW3hJd9YbU2sGf6Ai4"


def reference_base_spans(text, whole_matches=False):
    rules = [
        (ASSIGNMENT_PATTERN, 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    spans = [
        (match.start(0 if whole_matches else group), rule_index, match.end(group))
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [
        (BASE_KINDS[rule_index], start, end) for start, rule_index, end in sorted(spans)
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark, [(n, prose(300, n)) for n in range(5)] + EDGE_CASE_DOCUMENTS[:3]
    )
    return secret_scan.fit_secret_model(build_synthetic_training_set(docs))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = CharCnn(
        *(param.astype(float) for param in CharCnn.untrained(rng, np.arange(256)))
    )
    char_ids = rng.integers(256, size=(4, 12))
    labels = np.array([1, 0, 0, 1])

    def compute_loss():
        log_odds = network.log_odds(char_ids)
        return (np.logaddexp(0, log_odds) - labels * log_odds).mean()

    for param, gradient in zip(network, network.gradients(char_ids, labels)):
        step = 1e-8 * rng.normal(size=param.shape)
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-14
        )


KEYWORDS = "token", "API_KEY", "paſſword", "toKen"
TEXT_FRAGMENTS = *KEYWORDS, "=", ": ", '"', "AKIA", "ABCD1234", "abcdef01", "😀"


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), max_size=3
    )
)
def test_base_spans_are_always_reported(model, texts):
    texts = [
        *texts,
        'é token = "0123456789abcdef" secret=token:abcdefghijkl AKIA' + "0" * 14,
    ]
    for text, findings in zip(
        texts, secret_scan.scan_texts(model, to_string_array(texts))
    ):
        assert [
            finding[:3] for finding in findings if finding[0] in BASE_KINDS
        ] == reference_base_spans(text)


def test_recall_false_positive_rate_and_calibration_on_held_out_findings(model):
    held_out = list(generate_synthetic_findings(words(2000, "unseen"), 2000, seed=9))
    probabilities = model.probabilities(
        [Excerpt(*map(row.get, Excerpt._fields)) for row in held_out]
    )
    is_secret = np.array([row["is_secret"] for row in held_out])
    predicted = probabilities >= [model.thresholds[row["kind"]] for row in held_out]
    assert predicted[is_secret].mean() >= 0.97
    assert predicted[~is_secret].mean() <= 0.03
    assert abs(probabilities.mean() - is_secret.mean()) < 0.01


@pytest.mark.parametrize(
    "text, secret",
    [
        (f"ba de {TOKEN} fi go", TOKEN),
        ("db_pass: 'k#9Vq!2xLm7'", "k#9Vq!2xLm7"),
        ("amqp://worker:T7u$wQ9zPe@example.org/jobs", "T7u$wQ9zPe"),
        (
            'auth = "9F3A61C07BD24E85A1C9D0773E5B28F4"',
            "9F3A61C07BD24E85A1C9D0773E5B28F4",
        ),
        ('checksum = "9F3A61C07BD24E85A1C9D0773E5B28F4"', None),
        ("pwd = ${SERVER_LOGIN}", None),
        ("call getDefaultSessionManagerConfig first", None),
    ],
)
def test_model_detects_additional_spans_by_value_and_context(model, text, secret):
    [findings] = secret_scan.scan_texts(model, to_string_array([text]))
    assert [text[start:end] for _, start, end, _ in findings] == (
        [secret] if secret else []
    )


def test_redacts_secrets_and_preserves_edge_case_rows(spark, model):
    secret_text = f'😀 token = "{"ab12" * 10}" and {TOKEN}.'
    rows = [
        (1, secret_text),
        (2, f"{LONG_TEXT} {secret_text}"),
        (3, "f0" * 100_000),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs = make_documents(spark, rows, "findings", "redacted")
    scanned = secret_scan.scan_secrets(docs, model).collect()
    assert (len(scanned), ids(row for row in scanned if row.findings)) == (
        len(rows),
        [1, 2, 3],
    )

    redacted = secret_scan.redact_secrets(docs, model, "<>")
    expected_text = '😀 token = "<>" and <>.'
    assert redacted.columns == docs.columns
    expected = [
        (1, expected_text),
        (2, f"{LONG_TEXT} {expected_text}"),
        (3, "<>"),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert [row[:2] for row in redacted.collect()] == expected
    assert secret_scan.redact_secrets(make_documents(spark, []), model).collect() == []


def test_fit_rejects_single_class_training_data(spark):
    schema = "kind string, before string, value string, after string, is_secret boolean"
    with pytest.raises(ValueError, match="both needed"):
        secret_scan.fit_secret_model(
            make_df(spark, [(None, None, "a", None, True)], schema)
        )


def test_findings_match_reference_on_sample_corpus(spark, sample_corpus):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(sample_corpus, "documents")
    }
    actual = queries.secret_findings(spark, sample_corpus).collect()
    assert ids(actual) == sorted(texts)
    for row in actual:
        spans = reference_base_spans(texts[row.doc_id], whole_matches=True)
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(",")) and bool(
            expected_spans
        ) == bool(row.spans)


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    expected = {
        '😀 Token = "0123456789abcdef"': "assign:2:27,hex:11:27",
        "0123456789abcdefapi_key:AKIA0123456789ABCD": "hex:0:17,assign:16:42,access:24:42",
        "token=abc": "",
        None: "",
    }
    make_documents(spark, list(enumerate(expected))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, expected_spans in zip(actual, expected.values(), strict=True):
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert set(expected_spans.split(",")) <= set(row.spans.split(","))
