"""Detect and redact credentials in text.

Regex patterns generate candidates, and a character-level CNN scores each one together with its
surrounding context. The three base kinds are always reported, since a false negative costs more
than a false positive. The broader kinds are reported only if their score meets a threshold.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.char_cnn import VOCAB_SIZE, CharCnn, train_network
from candlewick.llm.documents import annotate
from candlewick.llm.training import Adam, sigmoid
from candlewick.llm.words import matches


class _SecretRule(NamedTuple):
    """A detection rule. The last group of ``pattern`` is the secret; ``clue`` is a prefilter."""

    pattern: str
    shortest: int
    clue: str


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
_AFTER_KEYWORD_PATTERN = (
    r"""(?i)(?:(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|credentials?)["']? *[:=] *"""
    r"""["']?|bearer +)([!#-&(-+\--:<-~]{6,})"""
)
_URL_PASSWORD_PATTERN = r"://[\w.%-]{1,64}:([!-.0-?A-~]+)@"

SECRET_RULES = {
    "assign": _SecretRule(_ASSIGNMENT_PATTERN, 12, _ASSIGNMENT_PATTERN),
    "access": _SecretRule("(AKIA[A-Z0-9]+)", 18, "AKIA"),
    "hex": _SecretRule("([0-9a-f]{16,})", 16, "[0-9a-f]{16}"),
    "keyword": _SecretRule(_AFTER_KEYWORD_PATTERN, 6, _AFTER_KEYWORD_PATTERN),
    "url": _SecretRule(_URL_PASSWORD_PATTERN, 4, _URL_PASSWORD_PATTERN),
    # Match long tokens, requiring a digit or a lower-to-upper case change to exclude plain words.
    "opaque": _SecretRule(
        r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*?(?:\d|[a-z][A-Z]))"
        r"([\w+/-]+(?:\.[\w+/-]{16,})*={0,2})",
        20,
        r"[\w+/-]{9}(\d|[a-z][A-Z])|(\d|[a-z][A-Z])[\w+/-]{9}",
    ),
}
BASE_KINDS = ["assign", "access", "hex"]

# Network input widths: left context, one chunk of the candidate, and right context.
_BEFORE, _PIECE, _AFTER = 24, 48, 8

# Bit flag that distinguishes candidate characters from context characters.
_VALUE_WIDTH = 0x80

_OUTPUT_SCHEMA = (
    "findings array<struct<kind: string, start: long, end: long, probability: double>>"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Excerpt(NamedTuple):
    before: str
    value: str
    after: str


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its Platt scaling parameters and per-kind thresholds."""

    network: CharCnn
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    def probabilities(self, excerpts: Sequence[Excerpt]) -> np.ndarray:
        slope, intercept = self.calibration
        return sigmoid(slope * _predict_log_odds(self.network, excerpts) + intercept)


def find_candidates(text: str, kinds: Iterable[str] = SECRET_RULES) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches that meet its minimum length."""
    for kind in kinds:
        pattern = re.compile(SECRET_RULES[kind].pattern, re.ASCII)
        for match in pattern.finditer(text):
            start, end = match.span(pattern.groups)
            if end - start >= SECRET_RULES[kind].shortest:
                yield Span(kind, start, end)


def extract_excerpt(text: str, span: Span) -> Excerpt:
    _, start, end = span
    return Excerpt(
        text[max(start - _BEFORE, 0) : start], text[start:end], text[end : end + _AFTER]
    )


def _encode(excerpts: Sequence[Excerpt]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of symbols per candidate chunk, and the excerpt index of each row."""
    width = _BEFORE + _PIECE + _AFTER
    rows = []
    excerpt_indices = []
    lengths = []
    for excerpt_index, (before, value, after) in enumerate(excerpts):
        before = before.lower()[-_BEFORE:].rjust(_BEFORE)
        after = after.lower()[:_AFTER]
        last_start = max(len(value) - _PIECE, 0)
        for start in (*range(0, last_start, _PIECE), last_start):
            chunk = value[start : start + _PIECE]
            rows.append((before + chunk + after).ljust(width))
            excerpt_indices.append(excerpt_index)
            lengths.append(len(chunk))
    symbols = np.frombuffer("".join(rows).encode("ascii", "replace"), np.uint8).reshape(
        -1, width
    )
    offset = np.arange(width) - _BEFORE
    value_mask = (offset >= 0) & (offset < np.array(lengths)[:, None])
    return symbols | value_mask * np.uint8(_VALUE_WIDTH), np.array(
        excerpt_indices, np.intp
    )


def _predict_log_odds(network: CharCnn, excerpts: Sequence[Excerpt]) -> np.ndarray:
    """Return each candidate's maximum log odds across its chunks."""
    symbols, excerpt_indices = _encode(excerpts)
    max_log_odds = np.full(len(excerpts), -np.inf)
    np.maximum.at(max_log_odds, excerpt_indices, network.log_odds(symbols))
    return max_log_odds


def _build_symbol_families() -> np.ndarray:
    families = np.arange(VOCAB_SIZE)
    for first, last in ("09", "AZ", "az"):
        for flag in (0, _VALUE_WIDTH):
            families[ord(first) + flag : ord(last) + flag + 1] = ord(first) + flag
    return families


def _calibrate(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling, using smoothed targets to avoid overconfidence on separable data."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    coefficients = np.array([1.0, 0.0])
    optimiser = Adam([coefficients], rate=0.02)
    for _ in range(300):
        errors = sigmoid(coefficients[0] * log_odds + coefficients[1]) - targets
        optimiser.step([np.array([errors @ log_odds, errors.sum()])])
    return float(coefficients[0]), float(coefficients[1])


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = 0.98,
    max_findings: int = 20_000,
    steps: int = 1200,
) -> SecretModel:
    """Train a model on labelled ``findings(kind, before, value, after, is_secret)``.

    Samples up to ``max_findings`` distinct rows by hash, ignoring those with no value or label.
    A quarter of the sample is held out to calibrate probabilities and to lower each kind's
    threshold from 0.5 as needed to reach ``min_recall``.
    """
    context_cols = (
        F.coalesce(side, F.lit("")).alias(side) for side in ("before", "after")
    )
    valid_df = findings.filter("value != '' AND is_secret IS NOT NULL")
    valid_df = valid_df.select(
        "kind", "value", *context_cols, F.col("is_secret").cast("boolean")
    ).distinct()
    sample = (
        valid_df.orderBy(F.xxhash64("value"), *valid_df.columns)
        .limit(max_findings)
        .toArrow()
    )
    excerpts = list(
        map(Excerpt, *(sample[name].to_pylist() for name in Excerpt._fields))
    )
    labels, kinds = sample["is_secret"].to_numpy(), sample["kind"].to_numpy()

    # The sample is sorted by value hash to keep the same value from leaking across the split.
    n_holdout = len(sample) // 4
    if any(len(set(split)) < 2 for split in (labels[:n_holdout], labels[n_holdout:])):
        raise ValueError("too few findings: secrets and false alarms are both needed")
    symbols, excerpt_indices = _encode(excerpts[n_holdout:])
    network = train_network(
        symbols, labels[n_holdout:][excerpt_indices], _build_symbol_families(), steps
    )

    log_odds, labels, kinds = (
        _predict_log_odds(network, excerpts[:n_holdout]),
        labels[:n_holdout],
        kinds[:n_holdout],
    )
    slope, intercept = _calibrate(log_odds, labels)
    thresholds = {}
    for kind in SECRET_RULES:
        positive_mask = labels & (kinds == kind)
        positive_scores = sigmoid(
            slope * log_odds[positive_mask if positive_mask.any() else labels]
            + intercept
        )
        thresholds[kind] = min(
            0.5, float(np.quantile(positive_scores, 1 - min_recall, method="lower"))
        )
    return SecretModel(network, (slope, intercept), thresholds)


def _sort_findings(findings: Iterable[tuple]) -> list[tuple]:
    kind_rank = list(SECRET_RULES).index
    return sorted(findings, key=lambda finding: (finding[1], kind_rank(finding[0])))


def _filter_findings(
    model: SecretModel, scored_spans: list[tuple[Span, float]]
) -> list[tuple]:
    """Return base-kind spans and non-nested spans that meet their threshold, sorted by start."""
    candidates = [
        (*span, probability)
        for span, probability in scored_spans
        if span.kind in BASE_KINDS or probability >= model.thresholds[span.kind]
    ]
    kind_rank = list(SECRET_RULES).index
    max_end = 0
    findings = []
    for kind, start, end, probability in sorted(
        candidates, key=lambda f: (f[1], -f[2], kind_rank(f[0]))
    ):
        if kind in BASE_KINDS or end > max_end:
            findings.append((kind, start, end, probability))
        max_end = max(max_end, end)
    return _sort_findings(findings)


def scan_texts(model: SecretModel, texts: pa.Array) -> list[list[tuple]]:
    """Return a list of ``(kind, start, end, probability)`` findings for each text."""
    prefilter_pattern = "|".join(f"(?:{rule.clue})" for rule in SECRET_RULES.values())
    text_indices = np.flatnonzero(matches(texts, prefilter_pattern))
    candidate_texts = texts.take(text_indices)
    kind_masks = {
        kind: matches(candidate_texts, rule.clue) for kind, rule in SECRET_RULES.items()
    }

    spans, excerpts = {}, []
    for i, (text_index, text) in enumerate(
        zip(text_indices.tolist(), candidate_texts.to_pylist())
    ):
        spans[text_index] = list(
            find_candidates(
                text, [kind for kind in SECRET_RULES if kind_masks[kind][i]]
            )
        )
        excerpts += (extract_excerpt(text, span) for span in spans[text_index])
    probabilities = iter(model.probabilities(excerpts).round(5).tolist())
    return [
        (
            _filter_findings(model, list(zip(spans[text_index], probabilities)))
            if text_index in spans
            else []
        )
        for text_index in range(len(texts))
    ]


def _expand_assignment_spans(text: str, findings: list[tuple]) -> list[tuple]:
    """Expand each ``assign`` span to its full regex match and re-sort the findings."""
    if not any(kind == "assign" for kind, *_ in findings):
        return findings
    match_starts = {
        ("assign", m.start(2)): m.start()
        for m in re.finditer(_ASSIGNMENT_PATTERN, text, re.ASCII)
    }
    return _sort_findings(
        (kind, match_starts.get((kind, start), start), *rest)
        for kind, start, *rest in findings
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, whole_assignments: bool = False
) -> DataFrame:
    """Add a ``findings`` column with each secret's kind, span and calibrated probability.

    Spans are end-exclusive code point ranges that omit the keyword. With ``whole_assignments``,
    ``assign`` spans start at the keyword instead. Findings are sorted by start, then kind; base
    kinds may overlap. Null or empty texts have no findings. Each row, including duplicates, is
    scanned independently and in full. An existing ``findings`` column is overwritten, and empty
    input returns no rows.
    """

    def scan_batch(texts: pa.Array) -> dict:
        findings = scan_texts(model, texts)
        if whole_assignments:
            findings = [
                f and _expand_assignment_spans(texts[i].as_py(), f)
                for i, f in enumerate(findings)
            ]
        return {"findings": findings}

    return annotate(docs, scan_batch, _OUTPUT_SCHEMA)


def _redact_text(text: str, findings: list[tuple], marker: str) -> str:
    parts, max_end = [], 0
    for _, start, end, _ in findings:
        if start >= max_end:
            parts += text[max_end:start], marker
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]])


def redact_secrets(
    docs: DataFrame, model: SecretModel, marker: str = "[secret removed]"
) -> DataFrame:
    """Replace each finding in ``text`` with ``marker``, preserving all rows and columns.

    Overlapping findings share one marker. Texts without findings, including nulls, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> dict:
        scanned = zip(texts.to_pylist(), scan_texts(model, texts))
        return {
            "redacted": [
                _redact_text(*pair, marker) if pair[1] else None for pair in scanned
            ]
        }

    annotated_df = annotate(
        docs.select(F.struct("*").alias("row"), "text"), redact_batch, "redacted string"
    )
    redacted_row = F.col("row").withField("text", F.coalesce("redacted", "text"))
    return annotated_df.select(redacted_row.alias("row")).select("row.*")
