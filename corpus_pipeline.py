"""From raw documents to a training order: filter, deduplicate, decontaminate, redact and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and
``benchmark`` tables, and processes the full output of the previous stage. Every stage reads
untruncated text, passes through extra columns regardless of name, and returns no rows for empty
input. Rows with a null or duplicate id are evaluated on their own text.
"""

import argparse
import json
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import decontamination, mixing, quality_rules, secret_scan, simhash
from candlewick.llm.secret_examples import build_synthetic_training_set
from candlewick.sources import filesystem
from candlewick.sources.scratch import scratch_folder, scratch_scope
from candlewick.sources.tables import read_table, table_path

# With one document per block, even a small batch matches the target weights.
_DOCUMENTS_PER_BLOCK = 1


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or mostly boilerplate."""
    return quality_rules.drop_low_quality(docs, quality_rules.fit_line_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, max_distance=2)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Rows with null text are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and recompute ``n_chars``. No rows are dropped."""
    model = secret_scan.fit_secret_model(build_synthetic_training_set(docs))
    redacted = secret_scan.redact_secrets(docs, model)
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave sources, weighted by the square root of their size, until one is exhausted.

    The result is in training order and includes each document's slot and position. Every source
    gets its own weight regardless of size, and null is treated as a single source.
    """
    return mixing.mix_sources(
        docs, mixing.compute_temperature_weights(docs), _DOCUMENTS_PER_BLOCK
    )


STAGES = [
    ("quality_rules", keep_content),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scans", remove_secrets),
    ("source_mixing", mix_to_target_weights),
]


def _unused_folder(spark: SparkSession, output_dir: str, stage_name: str) -> str:
    """Return the stage name, adding an attempt number if an interrupted run left files under it."""
    candidates = (
        f"{stage_name}-{attempt}" if attempt > 1 else stage_name for attempt in count(1)
    )
    return next(
        name
        for name in candidates
        if not filesystem.list_names(spark, f"{output_dir}/{name}")
    )


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's result under ``output_dir``.

    Each completed stage publishes a manifest, ``<output_dir>/<stage>.json``, with its directory and
    its input and output row counts. A rerun skips stages that have a manifest and fails if the
    input tables have changed. Without ``output_dir``, results go to the shared scratch directory
    and last until the application exits.
    """
    output_dir = output_dir or scratch_folder(spark, "corpus")
    input_summaries = {
        table: filesystem.get_content_summary(
            spark, table_path(sf_dir, table)
        )._asdict()
        for table in ("documents", "benchmark")
    }
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        manifest_path = f"{output_dir}/{stage_name}.json"
        if not filesystem.exists(spark, manifest_path):
            stage_dir = _unused_folder(spark, output_dir, stage_name)
            with scratch_scope():
                stage(spark, docs, sf_dir).write.mode("append").parquet(
                    f"{output_dir}/{stage_dir}"
                )
            output_count = spark.read.parquet(f"{output_dir}/{stage_dir}").count()
            manifest = {
                "folder": stage_dir,
                "read": docs.count(),
                "kept": output_count,
                "inputs": input_summaries,
            }
            filesystem.publish_text(spark, manifest_path, json.dumps(manifest))
        manifest = json.loads(filesystem.read_text(spark, manifest_path))
        if manifest["inputs"] != input_summaries:
            raise FileExistsError(f"{output_dir} holds a run over other inputs")
        docs = spark.read.parquet(f"{output_dir}/{manifest['folder']}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of the Parquet tables")
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        args.data,
        args.output,
    )
