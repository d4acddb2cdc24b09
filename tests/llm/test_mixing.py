"""Tests for Pfair source mixing against a sequential reference scheduler."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import count

import pytest
from pyspark.sql import functions as F

from candlewick.llm import mixing, queries
from candlewick.settings import overridden
from tests.llm.corpus import make_df, ids, with_conflicting_columns
from tests.support import LARGE_TABLE_STRATEGIES, assert_same_rows, get_executed_plan

DOCS_SCHEMA = "doc_id long, source string"


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_df(spark, list(enumerate(sources)), DOCS_SCHEMA)


def earliest_deadline_first(weights, n_slots):
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    served = [0] * len(weights)
    for slot in range(n_slots):
        released = [
            n for n, share in enumerate(shares) if math.floor(served[n] / share) <= slot
        ]
        next_source = min(
            released, key=lambda n: math.ceil((served[n] + 1) / shares[n])
        )
        served[next_source] += 1
        yield next_source


def count_exchanges_with_column(df, column):
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(n) for n in range(node.children().size()))
    return sum(
        "Exchange" in n.nodeName() and column in n.schema().catalogString()
        for n in nodes
    )


@pytest.mark.parametrize("parts", [[1], [5, 3, 2], [12, 1, 1, 1, 1, 1, 1, 1]])
def test_every_prefix_is_within_one_block_of_target_weights(spark, parts):
    weights = {f"s{n}": part / 10 for n, part in enumerate(parts)}
    docs = make_corpus(spark, dict.fromkeys(weights, 41) | {"s0": 400})
    mixed = mixing.mix_sources(docs, weights, block_size=3).collect()
    assert [row.position for row in mixed] == list(range(len(mixed)))
    assert len(set(ids(mixed))) == len(mixed) > 100
    assert all(row.release <= row.slot < row.deadline for row in mixed)

    *schedule, exhausted_source = (
        f"s{n}" for n in earliest_deadline_first(parts, len(mixed) // 3 + 1)
    )
    assert [row.source for row in mixed] == [
        source for source in schedule for _ in range(3)
    ]
    assert (
        schedule.count(exhausted_source)
        == (400 if exhausted_source == "s0" else 41) // 3
    )
    for n_slots in range(len(schedule) + 1):
        block_counts = Counter(schedule[:n_slots])
        for source, part in zip(weights, parts):
            assert abs(block_counts[source] - Fraction(n_slots * part, sum(parts))) < 1


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = make_corpus(spark, {"hot": 600, "cold": 60})
    weights = {"hot": 2, "cold": 1}
    baseline = mixing.schedule_sources(docs, weights).collect()
    with overridden(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_same_rows(
            mixing.schedule_sources(docs.repartition(5), weights), baseline
        )
    assert sorted(mixing.schedule_sources(docs, weights, seed=1).collect()) != sorted(
        baseline
    )


def test_supports_weighting_by_token_count(spark):
    rows = [(n, "books", 40 + n % 21) for n in range(60)]
    rows += [(n, "posts", [None, 0, 3, 7][n % 4]) for n in range(100, 900)]
    docs = make_df(spark, rows, f"{DOCS_SCHEMA}, tokens int")
    mixed = mixing.mix_sources(
        docs, {"books": 1, "posts": 1}, 100, size="tokens"
    ).collect()
    assert len({row.position for row in mixed}) == len(mixed)

    token_counts = Counter()
    for row in mixed:
        assert (row.block, row.position % 100) == divmod(token_counts[row.source], 100)
        token_counts[row.source] += row.tokens or 1
        assert abs(token_counts["books"] - token_counts["posts"]) < 100 + 60
    assert token_counts["posts"] == 2400
    weights = dict(
        mixing.compute_temperature_weights(docs, exponent=1, size="tokens").collect()
    )
    assert weights == pytest.approx({"books": 2973 / 5373, "posts": 2400 / 5373})


def test_skewed_ids_are_spread_across_partitions_without_changing_schedule(spark):
    rows = [([None, 7, n][n % 3], "ab"[n % 5 == 0]) for n in range(3000)]
    docs = make_df(spark, rows, DOCS_SCHEMA)
    weights = {"a": 3, "b": 1}
    baseline = mixing.schedule_sources(docs, weights).collect()
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with overridden(spark, LARGE_TABLE_STRATEGIES | many_partitions_conf):
        schedule = mixing.schedule_sources(docs, weights)
        rows_with_partition_id = schedule.select("*", F.spark_partition_id()).collect()
    assert_same_rows([row[:-1] for row in rows_with_partition_id], baseline)
    assert max(Counter(row[-1] for row in rows_with_partition_id).values()) < 0.2 * len(
        rows
    )


def test_edge_case_rows_are_scheduled_or_flagged(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (2, None),
        (3, "unlisted"),
        (4, "muted"),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "slot", "rank", "stream", "offset"
    )
    actual = mixing.schedule_sources(docs, {"a": 1, None: 1, "muted": 0}, 1).collect()
    assert ids(actual) == ids(rows)
    assert {row.rank for row in actual} == {"extra"}
    assert sorted(row.slot for row in actual if row.source == "a") == [0, 2, 4]
    assert sorted(row.slot for row in actual if row.doc_id in (2, 3, 5)) == [1, 3, 5]
    assert [(row.doc_id, row.position) for row in actual if not row.on_target] == [
        (4, None)
    ]
    assert mixing.mix_sources(docs, {"absent": 2, "a": 1}, 1).collect() == []
    for invalid_weights in ({"a": 0}, {"a": 2, "b": -1}, {"a": 1, "b": math.pi}):
        with pytest.raises(ValueError, match="weights"):
            mixing.schedule_sources(docs, invalid_weights)


def test_temperature_weights_keep_small_sources_separate_and_cap_upweighting(spark):
    docs = make_corpus(spark, {"hot": 6400, "warm": 1600, "x": 4, "y": 3, None: 1})
    parts = {"hot": 5328, "warm": 2664, "x": 8, "y": 6, None: 2}
    expected = {source: part / 8008 for source, part in parts.items()}
    assert dict(mixing.compute_temperature_weights(docs).collect()) == pytest.approx(
        expected
    )


def test_schedules_hot_source_with_thousands_of_small_sources(spark):
    sizes = {"hot": 6000} | {f"s{n}": 3 + n % 3 for n in range(3000)}
    docs = make_corpus(spark, sizes)
    norm = sum(map(math.sqrt, sizes.values()))
    actual = mixing.schedule_sources(
        docs, mixing.compute_temperature_weights(docs), 1
    ).collect()
    assert len({row.slot for row in actual}) == len(actual) == 18_000
    for row in actual:
        weight = math.sqrt(sizes[row.source]) / norm
        assert math.isclose(row.target_weight, weight)
        assert row.release == math.floor(row.block / weight) <= row.slot
        assert row.deadline == math.ceil((row.block + 1) / weight) > row.slot

    mixed = [row for row in actual if row.on_target]
    assert sorted(row.slot for row in mixed) == list(range(len(mixed)))
    doc_counts = Counter(row.source for row in mixed)
    assert all(
        abs(doc_counts[s] - len(mixed) * math.sqrt(n) / norm) < 1
        for s, n in sizes.items()
    )
    assert min(doc_counts[source] for source in sizes) == 3


@pytest.mark.parametrize("sources", [3, 12, 60])
def test_assigns_slots_earliest_deadline_first_across_spans(spark, sources):
    rng = random.Random(sources)
    parts = {
        f"s{n:02}": 1 + int(rng.random() ** 4 * 9000 / sources) for n in range(sources)
    }
    period = sum(parts.values())
    sizes = {
        s: 1 + rng.randint(2000, 5000) * part // period for s, part in parts.items()
    }
    blocks = sorted(
        (math.ceil(Fraction((k + 1) * period, part)), source, k, k * period // part)
        for source, part in parts.items()
        for k in range(sizes[source] + 1)
    )
    schedule = {}
    for _, source, block, release in blocks:
        schedule[next(slot for slot in count(release) if slot not in schedule)] = (
            source,
            block,
        )
    expected = {
        slot: (source, k) for slot, (source, k) in schedule.items() if k < sizes[source]
    }
    actual = mixing.schedule_sources(make_corpus(spark, sizes), parts, 1).collect()
    assert {row.slot: (row.source, row.block) for row in actual} == expected


def test_includes_single_row_rare_and_null_sources_under_heavy_skew(spark):
    docs = make_corpus(spark, {"hot": 49_998, "rare": 1, None: 1})
    schedule = mixing.schedule_sources(
        docs, mixing.compute_temperature_weights(docs), 1
    )
    actual = schedule.toArrow().to_pylist()
    assert len({row["position"] for row in actual} - {None}) == 50_000
    rare_rows = [
        (row["target_weight"], row["on_target"])
        for row in actual
        if row["source"] != "hot"
    ]
    assert rare_rows == [(pytest.approx(2 / 50_000), True)] * 2


def test_text_is_shuffled_once_for_scheduling_and_once_for_sorting(spark, tmp_path):
    rows = [(n, "ab"[n % 3 == 0], f"text {n}") for n in range(300)]
    make_df(spark, rows, f"{DOCS_SCHEMA}, text string").write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with overridden(spark, no_broadcast_conf):
        mixed = mixing.mix_sources(docs, {"a": 2, "b": 1}, 1)
        assert count_exchanges_with_column(mixed, "text") == 2
        actual = mixed.collect()
    assert [row.position for row in actual] == list(range(300))
    assert sorted(row[:3] for row in actual) == rows


def test_query_schedules_every_document_without_python_udfs(spark, sample_corpus):
    schedule = queries.mixing_schedule(spark, sample_corpus)
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop",
        get_executed_plan(schedule),
    )
    assert len({row.position for row in schedule.collect()} - {None}) == 1000


def test_empty_input_returns_no_rows(spark):
    empty_docs = make_df(spark, [], DOCS_SCHEMA)
    assert (
        mixing.schedule_sources(
            empty_docs, mixing.compute_temperature_weights(empty_docs)
        ).collect()
        == []
    )
