"""Streaming and incremental jobs on small built rows.

Each stream reads files written into a folder one delivery at a time. The final tables
are compared with a brute-force pandas answer or with the batch job over the same rows,
after a stop and a restart from the same checkpoint half-way through the files.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest

from candela.operators import bars as B
from candela.operators import indicators as I
from candela.plans import incremental_jobs as INC
from candela.schemas import DAILY_BARS, EXCHANGES, LISTINGS, TECHNICAL_FEATURES, TRADES
from candela.sources import partitioned_table as PT
from candela.streaming import bar_streams as BS

NAN = float("nan")


def _ts(day: dt.date, hour: int = 22, minute: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, minute)


def _write_delivery(spark, rows, schema, folder, index):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/delivery-{index:03d}")


def _deliver(spark, deliveries, schema, source, first, last):
    """Move deliveries [first, last) into the stream's source folder as single files."""
    for i in range(first, last):
        staging = f"{source}-staging/{i:03d}"
        _write_delivery(spark, deliveries[i], schema, staging, i)
        part = next(
            os.path.join(root, f) for root, _, files in os.walk(staging) for f in files
            if f.startswith("part-") and f.endswith(".parquet")
        )
        os.makedirs(source, exist_ok=True)
        os.link(part, os.path.join(source, f"delivery-{i:03d}.parquet"))


def _bar_deliveries():
    """Two tickers over about four months of weekdays, delivered in five loads.

    Odd rows: a later revision of an early bar, an older copy arriving after the newer
    one, exact repeats, a NaN close, a missing volume and a missing close.
    """
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(130)]
    days = [d for d in days if d.weekday() < 5]
    rows = []
    for t_i, ticker in enumerate(["AAA", "BBB"]):
        for i, d in enumerate(days):
            close = 100.0 + 10 * t_i + math.sin(i / 3.0) * 5 + i * 0.1
            rows.append((ticker, d, close - 1, close + 1, close - 2, close, 1000 + i, _ts(d)))
    chunk = len(rows) // 4
    loads = [rows[i * chunk:(i + 1) * chunk] for i in range(3)] + [rows[3 * chunk:]]
    early = days[5]
    revised = ("AAA", early, 1.0, 2.0, 0.5, 1.5, 7, _ts(days[-1], 23))
    stale = ("AAA", early, 9.0, 9.0, 9.0, 9.0, 9, _ts(early, 21))
    nan_close = ("BBB", days[40], 1.0, 2.0, 0.5, NAN, 5, _ts(days[-1], 23))
    no_volume = ("BBB", days[41], 1.0, 2.0, 0.5, 1.25, None, _ts(days[-1], 23))
    no_close = ("AAA", days[60], 1.0, 2.0, 0.5, None, 3, _ts(days[-1], 23))
    loads.append([revised, stale, nan_close, no_volume, no_close, revised, loads[0][0]])
    return loads


def _latest_by_pandas(rows) -> pd.DataFrame:
    pdf = pd.DataFrame(rows, columns=DAILY_BARS.fieldNames())
    return pdf.sort_values("loaded_at", kind="stable").drop_duplicates(["ticker", "date"], keep="last")


def _frame(df, keys=("ticker", "date")) -> pd.DataFrame:
    pdf = df.toPandas() if not isinstance(df, pd.DataFrame) else df
    pdf = pdf.copy()
    if "date" in pdf:
        pdf["date"] = pd.to_datetime(pdf["date"]).dt.date
    return pdf.sort_values(list(keys)).reset_index(drop=True)


def _assert_same(actual: pd.DataFrame, expected: pd.DataFrame, columns):
    a, e = _frame(actual[columns]), _frame(expected[columns])
    assert len(a) == len(e)
    for c in columns:
        if a[c].dtype.kind == "f" or e[c].dtype.kind == "f":
            pd.testing.assert_series_equal(a[c].astype("float64"), e[c].astype("float64"), check_names=False,
                                           rtol=1e-9, atol=1e-12)
        else:
            assert a[c].astype(object).where(a[c].notna(), None).tolist() == \
                e[c].astype(object).where(e[c].notna(), None).tolist(), c


def test_bar_upsert_stream_survives_restart(spark, scratch):
    loads = _bar_deliveries()
    source, table, checkpoint = f"{scratch}/source", f"{scratch}/bars", f"{scratch}/checkpoint"
    _deliver(spark, loads, DAILY_BARS, source, 0, 2)
    first = BS.bar_upsert_stream(spark, source, table, checkpoint, max_files_per_trigger=1)
    _assert_same(first.toPandas(), _latest_by_pandas([r for load in loads[:2] for r in load]),
                 DAILY_BARS.fieldNames())
    _deliver(spark, loads, DAILY_BARS, source, 2, len(loads))
    final = BS.bar_upsert_stream(spark, source, table, checkpoint, max_files_per_trigger=2).toPandas()
    expected = _latest_by_pandas([r for load in loads for r in load])
    _assert_same(final, expected, DAILY_BARS.fieldNames())
    early = final[(final.ticker == "AAA") & (pd.to_datetime(final.date).dt.date == dt.date(2024, 1, 8))]
    assert early["close"].tolist() == [1.5]


def test_replayed_epoch_changes_nothing(spark, scratch):
    loads = _bar_deliveries()
    table = f"{scratch}/bars"
    batch = spark.createDataFrame(loads[0] + loads[4], DAILY_BARS)
    BS.merge_latest_deliveries(spark, batch, table, staging=f"{scratch}/staged/0")
    once = _frame(PT.read_table(spark, table, DAILY_BARS))
    BS.merge_latest_deliveries(spark, batch, table, staging=f"{scratch}/staged/0")
    twice = _frame(PT.read_table(spark, table, DAILY_BARS))
    pd.testing.assert_frame_equal(once, twice)


def test_stopped_commit_is_reapplied_from_staging(spark, scratch):
    loads = _bar_deliveries()
    table = f"{scratch}/bars"
    BS.merge_latest_deliveries(spark, spark.createDataFrame(loads[0], DAILY_BARS), table, staging=f"{scratch}/staged/0")
    batch = spark.createDataFrame(loads[1], DAILY_BARS)
    months = PT.distinct_months(batch)
    staged = PT.with_month(
        B.latest_bars(PT.read_partitions(spark, table, DAILY_BARS, months).drop(PT.PARTITION).unionByName(batch))
    )
    # A run that stopped after staging epoch 1 but before replacing any partition.
    staged.write.parquet(f"{table}/_staging/epoch=1")
    BS.merge_latest_deliveries(spark, batch, table, staging=f"{scratch}/staged/1")
    expected = _latest_by_pandas(loads[0] + loads[1])
    _assert_same(PT.read_table(spark, table, DAILY_BARS).toPandas(), expected, DAILY_BARS.fieldNames())


def _trade_deliveries():
    """Trades on two listed tickers and one unlisted, in three deliveries.

    Odd rows: a trade delivered again in a later delivery, an exact repeat inside one
    delivery, a late trade for an early day, trades with a missing price or size, two
    trades at the same instant (order by trade id), and a trade just before midnight
    UTC that belongs to the next local day in Tokyo.
    """
    base = dt.datetime(2024, 3, 4, 15, 0)
    rows = []
    tid = 0
    for day in range(4):
        for k in range(5):
            for ticker in ("AAA", "TKY", "ZZZ"):
                tid += 1
                ts = base + dt.timedelta(days=day, minutes=7 * k)
                rows.append((tid, ticker, ts, 10.0 + day + k * 0.5 + (tid % 3), 100 + tid, "X", ts + dt.timedelta(seconds=2)))
    first, second = rows[:30], rows[30:]
    redelivered = first[3][:6] + (first[3][6] + dt.timedelta(days=1),)
    same_instant = (9001, "AAA", base, 55.0, 1, "X", base + dt.timedelta(days=2))
    same_instant_2 = (9000, "AAA", base, 44.0, 1, "X", base + dt.timedelta(days=2))
    late = (9002, "AAA", base - dt.timedelta(days=1), 12.0, 3, "X", base + dt.timedelta(days=3))
    no_price = (9003, "AAA", base, None, 3, "X", base)
    no_size = (9004, "AAA", base, 13.0, None, "X", base)
    tokyo_next_day = (9005, "TKY", dt.datetime(2024, 3, 4, 23, 30), 20.0, 4, "X", base + dt.timedelta(days=3))
    third = [redelivered, same_instant, same_instant_2, late, no_price, no_size, tokyo_next_day, second[0]]
    return [first + [first[0]], second, third]


def _zones(spark):
    listings = spark.createDataFrame(
        [("AAA", "A Corp", "stock", 1, "USD", None, dt.date(2000, 1, 1), None),
         ("TKY", "T Corp", "stock", 2, "JPY", None, dt.date(2000, 1, 1), None)], LISTINGS)
    exchanges = spark.createDataFrame(
        [(1, "NYS", "New York", "America/New_York", "USD"), (2, "TSE", "Tokyo", "Asia/Tokyo", "JPY")], EXCHANGES)
    return listings, exchanges


def _bars_by_pandas(rows) -> pd.DataFrame:
    zones = {"AAA": "America/New_York", "TKY": "Asia/Tokyo"}
    pdf = pd.DataFrame(rows, columns=TRADES.fieldNames()).drop_duplicates("trade_id")
    pdf = pdf[pdf.price.notna() & pdf["size"].notna() & pdf.ticker.isin(list(zones))].copy()
    pdf["date"] = [
        pd.Timestamp(ts).tz_localize("UTC").tz_convert(zones[t]).date() for ts, t in zip(pdf.trade_ts, pdf.ticker)
    ]
    pdf = pdf.sort_values(["trade_ts", "trade_id"])
    out = pdf.groupby(["ticker", "date"], as_index=False).agg(
        open=("price", "first"), high=("price", "max"), low=("price", "min"), close=("price", "last"),
        volume=("size", "sum"),
    )
    out["volume"] = out["volume"].astype("int64")
    return out


def test_daily_bars_stream_counts_each_trade_once(spark, scratch):
    deliveries = _trade_deliveries()
    listings, exchanges = _zones(spark)
    source, table, checkpoint = f"{scratch}/source", f"{scratch}/bars", f"{scratch}/checkpoint"
    _deliver(spark, deliveries, TRADES, source, 0, 2)
    BS.daily_bars_stream(spark, source, listings, exchanges, table, checkpoint, max_files_per_trigger=1)
    _deliver(spark, deliveries, TRADES, source, 2, 3)
    final = BS.daily_bars_stream(spark, source, listings, exchanges, table, checkpoint, max_files_per_trigger=1)
    expected = _bars_by_pandas([r for d in deliveries for r in d])
    _assert_same(final.toPandas(), expected, ["ticker", "date", "open", "high", "low", "close", "volume"])


def _batch_features(spark, rows) -> pd.DataFrame:
    bars = spark.createDataFrame(rows, DAILY_BARS)
    return I.technical_features(I.indicators(B.current_bars(bars))).toPandas()


def test_technical_features_stream_follows_revisions(spark, scratch):
    loads = _bar_deliveries()
    source = f"{scratch}/source"
    bars, features, checkpoint = f"{scratch}/bars", f"{scratch}/features", f"{scratch}/checkpoint"
    _deliver(spark, loads, DAILY_BARS, source, 0, 3)
    BS.technical_features_stream(spark, source, bars, features, checkpoint, max_files_per_trigger=1)
    _deliver(spark, loads, DAILY_BARS, source, 3, len(loads))
    final = BS.technical_features_stream(spark, source, bars, features, checkpoint, max_files_per_trigger=1)
    expected = _batch_features(spark, [r for load in loads for r in load])
    _assert_same(final.toPandas(), expected, TECHNICAL_FEATURES.fieldNames())


def test_incremental_load_keeps_earlier_rows_and_reruns_cleanly(spark, scratch):
    rows = [r for load in _bar_deliveries() for r in load]
    bars = spark.createDataFrame(rows, DAILY_BARS)
    cutoff = dt.date(2024, 4, 15)
    table = f"{scratch}/features"
    INC.load_features(bars, table, since=None, until=cutoff)
    first = _frame(INC.read_feature_segments(spark, table))
    INC.load_features(bars, table, since=cutoff)
    INC.load_features(bars, table, since=cutoff)
    final = INC.read_feature_segments(spark, table).toPandas()
    _assert_same(final, _batch_features(spark, rows), TECHNICAL_FEATURES.fieldNames())
    before = _frame(final[pd.to_datetime(final.date).dt.date < cutoff])
    pd.testing.assert_frame_equal(before, first)
    assert (pd.to_datetime(first.date).dt.date < cutoff).all()


def test_new_checkpoint_ignores_what_another_stream_staged(spark, scratch):
    """A stream stopped with a complete staged copy; the next one starts at epoch 0 again."""
    loads = _bar_deliveries()
    old, new = spark.createDataFrame(loads[0], DAILY_BARS), spark.createDataFrame(loads[4], DAILY_BARS)
    old.write.parquet(f"{scratch}/first/staged/epoch-0/merged")
    new.coalesce(1).write.parquet(f"{scratch}/source")
    table = BS.bar_upsert_stream(spark, f"{scratch}/source", f"{scratch}/bars", f"{scratch}/second")
    assert table.select("ticker", "date").distinct().exceptAll(new.select("ticker", "date").distinct()).count() == 0
    assert table.count() == new.select("ticker", "date").distinct().count()


@pytest.mark.parametrize("step", ["stage_batch", "replace_keys"])
def test_daily_bars_stream_restarts_after_a_stop(spark, scratch, monkeypatch, step):
    """The first batch stops right after one of its writes; the next start must make it good."""
    deliveries = _trade_deliveries()
    listings, exchanges = _zones(spark)
    _deliver(spark, deliveries, TRADES, f"{scratch}/source", 0, len(deliveries))
    run = lambda: BS.daily_bars_stream(spark, f"{scratch}/source", listings, exchanges, f"{scratch}/bars", f"{scratch}/checkpoint")
    whole, calls = getattr(BS, step), []

    def stopping(*args):
        done = whole(*args)
        calls.append(step)
        if len(calls) == (2 if step == "stage_batch" else 1):  # the second staging follows the log's write
            raise RuntimeError("stopped")
        return done

    monkeypatch.setattr(BS, step, stopping)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.undo()
    expected = _bars_by_pandas([r for d in deliveries for r in d])
    _assert_same(run().toPandas(), expected, ["ticker", "date", "open", "high", "low", "close", "volume"])


def test_a_load_continues_from_the_state_of_the_one_before(spark, scratch):
    """Daily loads that are given no older bars, with a long gap and a ticker that starts late."""
    rows = [r for load in _bar_deliveries() for r in load]
    days = sorted({r[1] for r in rows})
    rows += [("GAP", d, 1.0, 1.0, 1.0, None if 3 < i < 70 else 50.0 + i, 1, _ts(d)) for i, d in enumerate(days)]
    rows += [("NEW", d, 1.0, 1.0, 1.0, 20.0 + i % 7, 1, _ts(d)) for i, d in enumerate(days[30:])]
    bounds = [None, days[60], days[61], days[75], None]
    table = f"{scratch}/features"
    for since, until in zip(bounds, bounds[1:]):
        given = [r for r in rows if (since is None or r[1] >= since) and (until is None or r[1] < until)]
        INC.load_features(spark.createDataFrame(given, DAILY_BARS), table, since, until)
    final = INC.read_feature_segments(spark, table).toPandas()
    _assert_same(final, _batch_features(spark, rows), TECHNICAL_FEATURES.fieldNames())


def test_only_changed_closes_count(spark, scratch):
    bar = lambda day, close, hour, volume=1: ("AAA", dt.date(2024, 1, day), 1.0, 1.0, 1.0, close, volume, _ts(dt.date(2024, 2, 1), hour))
    BS.merge_latest_deliveries(
        spark, spark.createDataFrame([bar(2, 5.0, 9), bar(3, NAN, 9), bar(4, 6.0, 9), bar(5, 7.0, 9)], DAILY_BARS), f"{scratch}/bars", f"{scratch}/s"
    )
    unchanged = [bar(2, 5.0, 9), bar(2, 5.0, 11, volume=2), bar(3, None, 11), bar(4, 9.0, 8)]
    found = lambda rows: [tuple(r) for r in BS.changed_closes(spark, spark.createDataFrame(rows, DAILY_BARS), f"{scratch}/bars").collect()]
    assert found(unchanged) == []
    assert found(unchanged + [bar(5, 7.5, 10), bar(8, None, 9)]) == [("AAA", dt.date(2024, 1, 5))]


@pytest.mark.parametrize("step", ["merge_latest_deliveries", "replace_rows_since", "overwrite_atomically"])
def test_technical_features_stream_restarts_after_a_stop(spark, scratch, monkeypatch, step):
    """The fourth batch stops right after one of its steps; a restart completes it."""
    loads = _bar_deliveries()
    folders = [f"{scratch}/{name}" for name in ("source", "bars", "features", "checkpoint")]
    _deliver(spark, loads, DAILY_BARS, folders[0], 0, len(loads))
    real, calls = getattr(BS, step), []

    def stopping(*args, **kwargs):
        done = real(*args, **kwargs)
        calls.append(step)
        if len(calls) == 4:
            raise RuntimeError("stopped for the test")
        return done

    monkeypatch.setattr(BS, step, stopping)
    with pytest.raises(Exception, match="stopped for the test"):
        BS.technical_features_stream(spark, *folders, max_files_per_trigger=1)
    monkeypatch.setattr(BS, step, real)
    final = BS.technical_features_stream(spark, *folders, max_files_per_trigger=1)
    expected = _batch_features(spark, [r for load in loads for r in load])
    _assert_same(final.toPandas(), expected, TECHNICAL_FEATURES.fieldNames())


def test_training_set_stream_labels_rows_when_the_next_one_comes(spark, scratch):
    from candela.operators import labeling as L

    loads = _bar_deliveries()
    folders = [f"{scratch}/{name}" for name in ("source", "bars", "labeled", "checkpoint")]
    for first, last in ((0, 4), (4, len(loads))):
        _deliver(spark, loads, DAILY_BARS, folders[0], first, last)
        final = BS.training_set_stream(spark, *folders, max_files_per_trigger=2)
        bars = B.current_bars(spark.createDataFrame([r for load in loads[:last] for r in load], DAILY_BARS))
        joined = I.technical_features(I.with_ema(L.with_next_feature_close(I.window_indicators(bars))), keep=("close", L.NEXT_CLOSE))
        expected = L.training_set(joined)
        assert final.columns == expected.columns
        _assert_same(final.toPandas(), expected.toPandas(), expected.columns)


def test_history_is_stored_without_a_copy_of_its_indicators(spark, scratch, monkeypatch):
    """A stream that starts from history needs each ticker's state, not every bar's indicators."""
    from candela.schemas import INDICATOR_STATE
    from candela.sources.bar_store import current_version_path

    history = spark.createDataFrame([r for load in _bar_deliveries() for r in load], DAILY_BARS)
    expected = I.indicator_state(I.indicators_after(None, B.current_bars(history))).toPandas()
    copies = []
    monkeypatch.setattr(type(history), "checkpoint", lambda self, eager=True: copies.append(self) or self)
    BS.start_from_history(spark, history, f"{scratch}/bars", f"{scratch}/checkpoint")
    assert not copies
    stored = spark.read.schema(INDICATOR_STATE).parquet(current_version_path(spark, f"{scratch}/checkpoint/indicator-state"))
    _assert_same(stored.toPandas(), expected, INDICATOR_STATE.fieldNames())
