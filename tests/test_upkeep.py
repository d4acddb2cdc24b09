"""Test stored tables and their maintenance jobs on synthetic bars."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from candlewick import cli
from candlewick.operators.prices import parse_prices
from candlewick.operators.trades import clean_trades
from candlewick.operators.versions import active_bars
from candlewick.plans import ingest, maintenance
from candlewick.queries import inputs, returns_sql, upkeep_sql
from candlewick.schema import BAR_COLUMNS, BAR_KEY, OHLCV_COLUMNS, PRICE_FIELDS
from candlewick.sources import files, filesystem
from candlewick.sources.stored_table import MAX_FOLDERS, StoredTable, by_date, by_ticker
from candlewick.sources.tables import read_table, table_path
from candlewick.streaming.trades import record_trades
from tests.markets import NEW_YEAR
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    column,
    make_raw_bars,
    table,
)

JANUARY_ROW = "2021-01-04,1,2,1,2,10,A"
FEBRUARY_ROW = "2021-02-01,3,4,3,4,10,A"


@pytest.fixture
def bars(spark, tmp_path):
    bars_table = StoredTable(spark, str(tmp_path / "bars"), by_date(days=1))
    maintenance.upsert_bars(bars_table, make_raw_bars(spark, JANUARY_ROW, FEBRUARY_ROW))
    return bars_table


def test_merge_rewrites_only_affected_partitions(spark, bars):
    before = bars.read()
    maintenance.upsert_bars(bars, make_raw_bars(spark, "2021-2-1,5,,,,,A", first_id=9))

    assert column(bars.read().orderBy("date"), "close") == [2.0, None]
    assert column(before.orderBy("date"), "close") == [2.0, 4.0]
    [unchanged_file] = set(before.inputFiles()) & set(bars.read().inputFiles())
    [superseded_folder] = bars.superseded_folders()
    assert column(spark.read.parquet(unchanged_file), "date") == [date(2021, 1, 4)]
    assert column(spark.read.parquet(superseded_folder), "close") == [4.0]


def test_failed_write_preserves_previous_version(bars):
    def fail_merge(existing, _changes):
        return existing.withColumn("open", F.raise_error("disk full").cast("double"))

    before = bars.read().collect()
    with pytest.raises(Exception, match="disk full"):
        bars.merge(bars.read(), fail_merge)
    assert_same_rows(bars.read(), before)


def test_interrupted_commit_preserves_previous_version(spark, bars, monkeypatch):
    def interrupt_publish(spark, path, text):
        filesystem.write_text(spark, f"{path}.0.draft", text[:10])
        raise InterruptedError

    updates = make_raw_bars(spark, "2021-02-01,5,6,5,6,10,A", first_id=9)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "publish_text", interrupt_publish)
        maintenance.upsert_bars(bars, updates)
    assert sorted(column(bars.read(), "bar_id")) == [1, 2]
    maintenance.upsert_bars(bars, updates)
    assert sorted(column(bars.read(), "bar_id")) == [1, 9]


def test_publishing_existing_version_fails(spark, bars):
    with pytest.raises(FileExistsError):
        filesystem.publish_text(spark, f"{bars.path}/versions/0000000001.json", "{}")


def test_reopened_table_preserves_partitioning(spark, bars):
    reopened = StoredTable(spark, bars.path, by_ticker())
    maintenance.upsert_bars(reopened, make_raw_bars(spark, JANUARY_ROW, first_id=9))
    assert sorted(column(reopened.read(), "bar_id")) == [2, 9]


def test_corrections_are_counted_and_take_precedence_over_later_loads(spark, bars):
    corrected_at = NEW_YEAR - timedelta(days=400)
    corrections = table(
        spark,
        "bar_corrections",
        [
            (1, "delete", *JANUARY_ROW.split(","), corrected_at),
            (2, "upsert", *JANUARY_ROW.split(","), None),
            (3, "upsert", *"2021-02-01,7,8,7,8,,A".split(","), corrected_at),
            (4, "upsert", *"2021-03-01,1,1,1,1,1,B".split(","), corrected_at),
            (5, "delete", *"2021-03-01,,,,,,C".split(","), corrected_at),
        ],
    )
    assert maintenance.apply_corrections(bars, corrections) == {
        "inserted": 1,
        "replaced": 1,
        "deleted": 1,
    }
    assert maintenance.apply_corrections(bars, corrections) == {
        "inserted": 0,
        "replaced": 0,
        "deleted": 0,
    }
    maintenance.upsert_bars(
        bars, make_raw_bars(spark, JANUARY_ROW, FEBRUARY_ROW, first_id=50)
    )
    assert sorted(column(active_bars(bars.read()), "correction_id")) == [3, 4]
    counts = files.read_parquet(spark, f"{bars.path}/correction_counts").orderBy(
        "applied_at"
    )
    assert column(counts, "deleted") == [1, 0]


def test_backfill_preserves_existing_files_and_is_idempotent(
    spark, odd_market, tmp_path
):
    price_files = read_table(spark, odd_market, "price_files")
    prices = StoredTable(spark, str(tmp_path / "prices"), by_date(days=91))
    prices.replace(inputs.prices(spark, odd_market).select(*BAR_COLUMNS))
    before = prices.read()

    inserted_count = ingest.backfill_from_files(prices, price_files).count()
    assert inserted_count > 0
    assert ingest.backfill_from_files(prices, price_files).count() == 0
    assert prices.read().count() == before.count() + inserted_count
    assert set(before.inputFiles()) < set(prices.read().inputFiles())


def test_history_refresh_is_idempotent(spark, odd_market, tmp_path):
    prices = inputs.prices(spark, odd_market)
    is_new = (F.col("bar_id") < 900) & F.coalesce(
        F.col("ticker") == "KELMQ", F.lit(True)
    )
    history = StoredTable(spark, str(tmp_path), by_ticker())
    maintenance.refresh_history(history, prices.filter(~is_new))
    files_before = set(history.read().inputFiles())

    for _ in range(2):
        maintenance.refresh_history(history, prices.filter(is_new))
        assert_matches_sql(history.read(), returns_sql.RETURN_HISTORY_SQL, odd_market)
    assert len(files_before - set(history.read().inputFiles())) <= 2 < len(files_before)


def test_late_bar_rewrites_only_its_ticker_bucket(spark, tmp_path):
    history = StoredTable(spark, str(tmp_path), by_ticker())
    initial_bars = make_raw_bars(spark, *(f"{FEBRUARY_ROW}{n}" for n in range(40)))
    maintenance.refresh_history(history, parse_prices(initial_bars))
    files_before = set(history.read().inputFiles())
    maintenance.refresh_history(
        history, parse_prices(make_raw_bars(spark, f"{JANUARY_ROW}7", first_id=99))
    )
    [rewritten_file] = set(history.read().inputFiles()) - files_before
    assert column(spark.read.parquet(rewritten_file), "ticker") == ["A7", "A7"]


def test_trade_updates_only_its_date_partition_and_folder_count_is_bounded(
    spark, tmp_path
):
    ledger, bars_table = (
        StoredTable(spark, str(tmp_path / name), by_date()) for name in "ab"
    )

    def make_trades(*id_day_pairs):
        rows = [
            (n, "A", NEW_YEAR + timedelta(days), 2.0, 1, NEW_YEAR)
            for n, days in id_day_pairs
        ]
        return table(spark, "trades", rows)

    record_trades(make_trades((-1, 0), (-2, 1), (-3, 2)), ledger, bars_table)
    files_before = set(ledger.read().inputFiles()), set(bars_table.read().inputFiles())
    second_day = clean_trades(make_trades((0, 1)))
    for trade_id in range(MAX_FOLDERS):
        record_trades(make_trades((trade_id, 1)), ledger, bars_table)
        assert len(ledger.read_partitions_of(second_day).inputFiles()) <= MAX_FOLDERS
    assert set(column(ledger.read_partitions_of(second_day), "date")) == {
        date(2022, 1, 2)
    }
    for stored_table, original_files in zip((ledger, bars_table), files_before):
        assert len(original_files & set(stored_table.read().inputFiles())) == 2
    assert column(bars_table.read().orderBy("date"), "trade_count") == [
        1,
        MAX_FOLDERS + 1,
        1,
    ]


def test_every_bar_is_accepted_or_quarantined_with_raw_values(
    spark, odd_market, tmp_path
):
    raw = inputs.raw_bars(spark, odd_market)
    statuses = ingest.validate_prices(raw, str(tmp_path))
    accepted, quarantine, counts = (
        files.read_parquet(spark, str(tmp_path / name))
        for name in ("accepted", "quarantine", "status_counts")
    )
    assert_same_rows(
        quarantine.drop("status"), raw.join(accepted, "bar_id", "left_anti")
    )
    assert_same_rows(counts, statuses.groupBy("status").count())
    assert counts.count() == 7


def test_bars_from_trades_are_exported_as_price_csv(spark, odd_market, tmp_path):
    path = str(tmp_path / "prices")
    exported = ingest.export_bars_from_trades(
        read_table(spark, odd_market, "trades"), path
    )
    read_back = parse_prices(files.read_prices(spark, path, multiline=True))
    assert_same_rows(read_back.select(*PRICE_FIELDS), exported.select(*PRICE_FIELDS))


def test_maintenance_cli_commands(spark, sample_market, tmp_path):
    bars_arg = f"--bars={table_path(sample_market, 'price_bars')}"
    corrections_arg = f"--corrections={table_path(sample_market, 'bar_corrections')}"
    cli.main(["validate", bars_arg, f"--output={tmp_path}"])
    cli.main(["correct", corrections_arg, f"--table={tmp_path}/bars", "--days=400"])
    cli.main(["upsert", bars_arg, f"--table={tmp_path}/bars"])
    cli.main(["refresh", bars_arg, f"--table={tmp_path}/history"])

    current, history = (
        StoredTable(spark, f"{tmp_path}/{n}").read() for n in ("bars", "history")
    )
    corrected = active_bars(current).select(*BAR_KEY, *OHLCV_COLUMNS, "correction_id")
    assert_matches_sql(corrected, upkeep_sql.CORRECTED_BARS_SQL, sample_market)
    assert_matches_sql(history, returns_sql.RETURN_HISTORY_SQL, sample_market)
    assert not files.read_parquet(spark, f"{tmp_path}/quarantine").isEmpty()
