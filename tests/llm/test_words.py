"""Tests for vectorized text processing, checked against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm.documents import iter_text_chunks
from candlewick.llm.training import sample_labelled_texts
from candlewick.llm.words import TokenizedBatch, ends_sentence, normalise_words
from tests.llm.corpus import LONG_TEXT, make_documents, make_df, to_string_array

TEXTS = st.lists(st.text("ab é😀\n\r\t\x0b\x1c\u00a0", max_size=30), max_size=5)


@settings(deadline=None)
@given(TEXTS)
def test_words_lines_and_offsets_match_python(texts):
    expected = [
        (text_index, match[0], *match.span())
        for text_index, text in enumerate(texts)
        for match in re.finditer(r"[^\x20\x09-\x0D]+", text)
    ]
    batch = TokenizedBatch(to_string_array(["before", *texts])[1:])
    indices = np.arange(len(batch.ids))
    actual = (
        batch.text_of,
        batch.vocabulary.take(batch.ids).to_pylist(),
        *batch.spans(indices, indices),
    )
    assert list(zip(*actual)) == expected
    assert batch.lines.to_pylist() == [
        f"{line}\n" for text in texts for line in text.split("\n")
    ]


def test_normalises_words_and_detects_sentence_ends():
    vocabulary = to_string_array(
        ["Straße,", "STRASSE!!", "--", "it's", 'said."', "3.5"]
    )
    assert normalise_words(vocabulary).to_pylist() == [
        "strasse",
        "strasse",
        "",
        "its",
        "said",
        "35",
    ]
    assert ends_sentence(vocabulary).tolist() == [
        False,
        True,
        False,
        False,
        True,
        False,
    ]


def test_chunking_preserves_texts_and_order():
    texts = ["a", None, LONG_TEXT, LONG_TEXT, "", "b"]
    chunks = [chunk.to_pylist() for chunk in iter_text_chunks(pa.array(texts))]
    assert len(chunks) > 1
    assert sum(chunks, []) == [text or "" for text in texts]


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    docs = make_documents(spark, [(n, f"{n:010d}") for n in range(50)])
    rows = [(n, n % 2 if n % 5 else None) for n in range(500)]
    labels = make_df(spark, rows, "doc_id long, odd int")
    texts, is_odd = sample_labelled_texts(
        docs, labels, "odd", max_documents=20, max_bytes=1000
    )
    assert [int(text) % 2 == 1 for text in texts.to_pylist()] == is_odd.tolist()
    assert len(texts) == 20 and all(int(text) % 5 for text in texts.to_pylist())
    capped_texts, _ = sample_labelled_texts(
        docs.repartition(3), labels, "odd", max_documents=20, max_bytes=175
    )
    assert capped_texts == texts[:17]
