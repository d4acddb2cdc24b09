"""Tests for exports and price file readers. The tickers and malformed files are synthetic."""

import csv
from datetime import date
from itertools import product

import pytest

from candlewick import settings
from candlewick.operators.prices import parse_history, parse_prices
from candlewick.schema import BAR_COLUMNS
from candlewick.sources import files
from candlewick.sources.price_files import read_price_files
from candlewick.sources.scratch import materialize
from candlewick.streaming.prices import append_daily_returns, watch_price_files
from candlewick.streaming.runner import StreamConfig
from tests.support import assert_same_rows, column

SPECIAL_CHARS = ' ,"\\\n\r\t\0#a😀\N{NO-BREAK SPACE}\N{BYTE ORDER MARK}'


@pytest.fixture
def report(spark):
    rows = [
        (date(2021, 1, 4), 0.1 + 0.2, None),
        (date(1999, 12, 31), 5e-324, None),
        (None,) * 3,
    ]
    return spark.createDataFrame(
        rows, "date DATE, mean DOUBLE, missing DOUBLE"
    ).repartition(3)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        None,
        *(
            "".join(chars)
            for n in range(1, 5)
            for chars in product(SPECIAL_CHARS, repeat=n)
        ),
    ]
    rows = [(n, text, text) for n, text in enumerate(texts)]
    path = str(tmp_path / "prices")
    files.write_csv(
        spark.createDataFrame(rows, "bar_id BIGINT, date STRING, ticker STRING"), path
    )
    assert (
        sorted(map(tuple, files.read_prices(spark, path, multiline=True).collect()))
        == rows
    )


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_export_does_not_overwrite_unrelated_files(report, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        files.write_csv(report, str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_json_schema_inference_reads_dates_as_strings(spark, report, tmp_path):
    files.write_json(report, str(tmp_path / "report"))
    inferred_df = files.read_json(spark, str(tmp_path / "report")).select(
        *report.columns
    )
    assert set(inferred_df.collect()) == {
        (d and str(d), *rest) for d, *rest in report.collect()
    }


@pytest.mark.parametrize(
    "read", [files.read_parquet, files.read_json, files.read_history]
)
def test_rejects_incomplete_export(spark, tmp_path, read):
    (tmp_path / "part-00000").write_text("bar_id,date\n1,2021-")
    with pytest.raises(files.IncompleteExportError):
        read(spark, str(tmp_path))


def test_read_prices_resolves_columns_by_name_and_assigns_ids(spark, tmp_path):
    path = tmp_path / "prices.csv"
    path.write_bytes(b'Ticker, Close,date\r\n" A,b",2.5,2021-1-4\r\nB,n/a,\r\n')
    prices = parse_prices(files.read_prices(spark, str(path))).orderBy("bar_id")
    assert prices.drop("bar_id").collect() == [
        (" A,b", 2.5, date(2021, 1, 4)),
        ("B", None, None),
    ]


def write_prices_csv(path, tickers, line_end):
    with path.open("w", newline="") as file:
        rows = (
            [n, "2021-01-04", 1, 2, 1, 2, 5, ticker] for n, ticker in enumerate(tickers)
        )
        csv.writer(file, lineterminator=line_end).writerows([BAR_COLUMNS, *rows])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "tickers", [["AAPL", "A,b", None], ["A", "A\nB", "C\r\nD", "E\r", None]]
)
def test_reads_lf_and_crlf_from_file_and_directory(spark, tmp_path, line_end, tickers):
    write_prices_csv(tmp_path / "part-0.csv", tickers, line_end)
    (tmp_path / "_SUCCESS").touch()
    path = str(tmp_path / "part-0.csv")
    multiline = "A\nB" in tickers
    for df in (
        files.read_prices(spark, path, multiline=True),
        files.read_prices(spark, str(tmp_path), multiline=multiline),
        files.read_history(spark, path, multiline=multiline),
        files.read_history(spark, str(tmp_path)),
    ):
        assert column(df, "ticker") == tickers


def test_file_stream_handles_mixed_line_endings(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    tickers = ["AAPL", "A\nB"]
    input_dir.mkdir()
    write_prices_csv(input_dir / "unix.csv", tickers, "\n")
    write_prices_csv(input_dir / "windows.csv", tickers, "\r\n")
    stream_df = watch_price_files(spark, str(input_dir), multiline=True)
    append_daily_returns(
        stream_df, f"{tmp_path}/out", StreamConfig(f"{tmp_path}/state")
    ).awaitTermination()
    assert sorted(column(spark.read.parquet(f"{tmp_path}/out"), "ticker")) == sorted(
        tickers * 2
    )


def test_read_history_fails_on_unexpected_multiline_record(spark, tmp_path):
    write_prices_csv(tmp_path / "history.csv", ["A\nB"], "\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_history(spark, str(tmp_path / "history.csv")).select(
            "ticker"
        ).collect()


def test_read_prices_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("open,close\n1,2\n")
    (tmp_path / "b.csv").write_text("close,open\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_prices(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("cumulative", ["cumulative_return", "daily_return_CumSal"])
def test_history_accepts_either_cumulative_return_column_name(
    spark, tmp_path, cumulative
):
    path = tmp_path / "history.csv"
    stat_columns = "average_daily_return,max_daily_return,min_daily_return"
    path.write_text(
        f"ticker,date,open,close,daily_return,{stat_columns},{cumulative},volume\n"
        "A,2021-01-04,2.0,3.0,50.0,oops,50.0,50.0,-1.5E-4,7\n"
    )
    [row] = parse_history(files.read_history(spark, str(path))).collect()
    assert row[1:] == (
        date(2021, 1, 4),
        2.0,
        3.0,
        50.0,
        None,
        50.0,
        50.0,
        -1.5e-4,
        7,
        "A",
    )


def test_each_price_file_is_parsed_with_its_own_header(spark, tmp_path):
    lines = ["", '"Ticker", OPEN ,open,note', '"A, ""old""",1,9,x,surplus', "", "B", ""]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (tmp_path / "b.csv").write_text('close,ticker\n2, C \nclose,ticker\n"",""')
    assert_same_rows(
        parse_prices(read_price_files(spark, str(tmp_path))).select(
            "ticker", "open", "close"
        ),
        [
            ('A, "old"', 1.0, None),
            ("B", None, None),
            (" C ", None, 2.0),
            ("ticker", None, None),
            (None, None, None),
        ],
    )


def test_large_price_file_preserves_line_order_across_splits(spark, tmp_path):
    (tmp_path / "file_id=7").mkdir()
    volumes = [str(n) for n in range(5000)]
    (tmp_path / "file_id=7" / "big.csv").write_text("\n".join(["volume", *volumes]))
    with settings.overridden(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        df = read_price_files(spark, str(tmp_path))
        assert df.select("file_id", "line_position.split").distinct().count() > 10
        assert (
            column(df.filter("file_id = 7").orderBy("line_position"), "volume")
            == volumes
        )


def test_materialize_writes_to_session_checkpoint_dir(spark, report):
    [path, *_] = materialize(report).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path
