"""Test that skew handling distributes hot keys across tasks without changing results."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from candlewick import settings
from candlewick.operators.lookup import Lookup
from candlewick.operators.running import RunningWindowSpec, with_running_totals
from candlewick.operators.skew import find_hot_keys
from tests.markets import INT64_MAX
from tests.support import LARGE_TABLE_STRATEGIES, assert_same_rows, get_executed_plan

# Prevent Spark from coalescing the small test partitions or broadcasting automatically.
CLUSTER_LIKE_CONF = {
    **LARGE_TABLE_STRATEGIES,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
}


def select_all_totals(prefix):
    return lambda totals: {
        f"{prefix}_{name}": total for name, total in totals._asdict().items()
    }


def largest_task_share(df) -> float:
    tasks = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(map(tasks.count, set(tasks))) / len(tasks)


def compute_expected_totals(rows, sort_key):
    totals = {}
    for _, group in groupby(
        sorted(rows, key=lambda row: str(row[1])), key=lambda row: row[1]
    ):
        seen = []
        for row_id, _, value in sorted(group, key=sort_key):
            seen += [] if value is None else [value]
            totals[row_id] = (
                len(seen),
                *(f(seen) if seen else None for f in (sum, max, min)),
            )
    return totals


@pytest.mark.parametrize(
    "kind, values",
    [
        ("BIGINT", [None, None, 0, 5, 5, 5, 5, -7, INT64_MAX, -INT64_MAX - 1]),
        ("DOUBLE", [None, None, 0.0, -0.0, 0.5, 0.5, 0.5, -2.25, 1024.0]),
    ],
)
def test_running_totals_with_hot_keys_match_python_reference(spark, kind, values):
    rng = random.Random(3)
    keys = ["hot"] * 40 + [None] * 25 + [f"k{n}" for n in range(35)]
    rows = [
        (n, rng.choice(keys), None if n < 200 else rng.choice(values))
        for n in range(1500)
    ]
    by_value = compute_expected_totals(
        rows, lambda row: (row[2] is None, -(row[2] or 0), row[0])
    )
    by_id = compute_expected_totals(rows, lambda row: row[0])

    df = spark.createDataFrame(rows, f"id INT, key STRING, value {kind}")
    window_specs = (
        RunningWindowSpec(
            "value", ["id"], select_all_totals("down"), largest_first="value"
        ),
        RunningWindowSpec("value", ["id"], select_all_totals("along")),
    )
    with settings.overridden(spark, LARGE_TABLE_STRATEGIES):
        assert set(find_hot_keys(df, "key").values) == {"hot", None}
        actual = with_running_totals(df, "key", *window_specs).orderBy("id").collect()
    assert [tuple(row) for row in actual] == [
        (*row, *by_value[row[0]], *by_id[row[0]]) for row in rows
    ]


@pytest.mark.parametrize("key", ["key", None])
def test_tied_rows_are_distributed_across_tasks(spark, key):
    df = spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, -1, id) AS key", "1 AS value"
    )
    window_spec = RunningWindowSpec(
        "value", ["id"], select_all_totals("down"), largest_first="value"
    )
    with settings.overridden(spark, CLUSTER_LIKE_CONF):
        assert largest_task_share(with_running_totals(df, key, window_spec)) < 0.2


def test_large_lookup_table_uses_salted_join(spark):
    df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, NULL, id) AS key")
    lookup_df = spark.range(0, 3000).selectExpr(
        "nullif(id, 0) AS key", "id + 1 AS found"
    )
    broadcast = Lookup(lookup_df, "key").onto(df)
    assert "BroadcastHashJoin" in get_executed_plan(broadcast)

    with settings.overridden(spark, CLUSTER_LIKE_CONF):
        salted = Lookup(lookup_df, "key").onto(df)
        assert re.search(r"SortMergeJoin .*_salt", get_executed_plan(salted))
        assert largest_task_share(salted) < 0.2
        assert_same_rows(salted, broadcast)
    assert broadcast.filter("key IS NULL AND found = 1").count() == 3000


def test_salting_supports_maps_and_dotted_column_names(spark):
    df = spark.range(3000).selectExpr("0L AS key", "struct(map('id', id)) AS `a.b`")
    lookup_df = spark.range(10).selectExpr("id AS key", "id + 1 AS found")
    with settings.overridden(spark, CLUSTER_LIKE_CONF):
        salted = Lookup(lookup_df, "key").onto(df)
        assert largest_task_share(salted) < 0.2
        assert salted.filter("found = 1").count() == 3000
