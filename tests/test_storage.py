"""Stored tables: an atomic overwrite publishes a new version and deletes nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from candela.sources.bar_store import POINTERS, current_version_path, overwrite_atomically, read_bars


def test_each_overwrite_publishes_a_version_and_keeps_the_earlier_ones(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="candela-table-"), "ohlcv")
    schema = "ticker string, date date, open double, high double, low double, close double, volume bigint"
    first = spark.createDataFrame([("AAA", dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10)], schema)
    second = spark.createDataFrame(
        [("AAA", dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.6, 11), ("BBB", dt.date(2024, 1, 2), 5.0, 6.0, 4.0, 5.5, 7)],
        schema,
    )
    v1 = overwrite_atomically(spark, first, table)
    v2 = overwrite_atomically(spark, second, table)
    assert v1 != v2 and current_version_path(spark, table) == v2
    assert sorted((r["ticker"], r["close"]) for r in read_bars(spark, v2).collect()) == [("AAA", 1.6), ("BBB", 5.5)]
    assert [r["close"] for r in read_bars(spark, v1).collect()] == [1.5]
    assert len([n for n in os.listdir(os.path.join(table, POINTERS)) if n.startswith("v-")]) == 2


def test_ohlcv_scan_reads_one_ticker_with_repeats_in_date_order(spark):
    import duckdb

    from candela.plans import bar_jobs

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    path = os.path.join(tables, "daily_bars.parquet")
    ticker = duckdb.sql(
        f"SELECT ticker FROM read_parquet('{path}') GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 1"
    ).fetchall()[0][0]
    expected = duckdb.sql(
        f"SELECT date, count(*) AS n FROM read_parquet('{path}') WHERE ticker = '{ticker}' GROUP BY date"
    ).fetchall()
    got = bar_jobs.ohlcv_scan(spark, tables, ticker).collect()
    assert sorted(r["position"] for r in got) == list(range(1, len(got) + 1))
    by_position = [r["date"] for r in sorted(got, key=lambda r: r["position"])]
    assert by_position == sorted(by_position)
    assert sorted((d, by_position.count(d)) for d in set(by_position)) == sorted(expected)
    assert bar_jobs.ohlcv_scan(spark, tables, ticker.lower() + "_unknown").count() == 0
