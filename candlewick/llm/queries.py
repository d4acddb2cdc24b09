"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The tables are ``documents``, ``pages``, ``benchmark`` and ``labels``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import (
    decontamination,
    html_extraction,
    licenses,
    mixing,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    toxicity,
    url_filter,
)
from candlewick.llm.known_licenses import known_licenses
from candlewick.llm.secret_examples import build_synthetic_training_set
from candlewick.llm.training import is_held_out
from candlewick.sources.tables import local_table, read_table

# Crawl policy rules as (action, host, path prefix). A host also matches its subdomains.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: Column | str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence, if any, from full licence text or a licence notice."""
    return licenses.scan_licenses(
        _read_documents(spark, data_dir), known_licenses(spark)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and identify the item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.detect_contamination(
        _read_documents(spark, data_dir), benchmark
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy's allow or block verdict for each page, with the matching rule."""
    rules = local_table(spark, URL_RULES, "action", "host", "path")
    return url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", simhash.as_hex("fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    docs = _read_documents(spark, data_dir)
    model = quality_classifier.fit_quality_model(
        docs, _read_training_labels(spark, data_dir)
    )
    return _select_predictions(
        quality_classifier.score_quality(docs, model), QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and find offending sentences with a model fitted on the training split."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(docs, _read_training_labels(spark, data_dir))
    return _select_predictions(
        toxicity.score_toxicity(docs, model), TOXICITY_THRESHOLD, "offending"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_shared_lines")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and content share, and whether it passes the quality rules."""
    docs = _read_documents(spark, data_dir)
    verdicts = quality_rules.apply_quality_rules(
        docs, quality_rules.fit_line_model(docs)
    )
    return verdicts.drop("text", "line_is_content")


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training order, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.schedule_sources(docs, mixing.compute_temperature_weights(docs))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a hash of the base kinds."""
    docs = _read_documents(spark, data_dir)
    model = secret_scan.fit_secret_model(build_synthetic_training_set(docs))

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = secret_scan.BASE_KINDS
    return secret_scan.scan_secrets(docs, model, whole_assignments=True).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )
