"""Operators on small rows built here, odd rows included, checked against plain-Python
versions of the same rules."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candela.operators import bars as B
from candela.operators import indicators as I
from candela.operators import splits as S
from candela.operators import statistics as ST

NAN = float("nan")
DAY0 = dt.date(2024, 1, 1)


def _day(i: int) -> dt.date:
    return DAY0 + dt.timedelta(days=i)


def _missing(x) -> bool:
    return x is None or (isinstance(x, float) and math.isnan(x))


def ema_by_hand(xs, span):
    """The recursion written out: first present value as is, then a gap-weighted update."""
    a = 2.0 / (span + 1)
    d = 1.0 - a
    out, y, gap = [], None, 0
    for x in xs:
        if _missing(x):
            if y is not None:
                gap += 1
            out.append(y)
            continue
        if y is None:
            y = float(x)
        else:
            w = d ** (gap + 1)
            y = (w * y + a * x) / (w + a)
        gap = 0
        out.append(y)
    return out


# Closes per ticker, with leading gaps, NaN, zero and a single-bar ticker.
SERIES = {
    "AAA": [None, None, 10.0, 11.0, NAN, None, 12.5, 12.0, 0.0, 5.0, 5.0, 6.0, None, 7.5],
    "BRK.B": [100.0 + 3 * math.sin(i) for i in range(40)],
    "0700": [42.0],
    "ZZZ": [None, NAN, None],
}


@pytest.fixture(scope="module")
def series(spark):
    rows = [(t, _day(i), x) for t, xs in SERIES.items() for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, "ticker string, date date, close double")


def _by_key(df, col):
    return {(r["ticker"], r["date"]): r[col] for r in df.collect()}


def _close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_ema_follows_the_recursion(series):
    got = _by_key(I.with_ema(series, spans=(3, 10)), "ema_3")
    got10 = _by_key(I.with_ema(series, spans=(3, 10)), "ema_10")
    for t, xs in SERIES.items():
        for span, values in ((3, got), (10, got10)):
            expected = ema_by_hand(xs, span)
            for i, e in enumerate(expected):
                assert _close(values[(t, _day(i))], e), (t, i, span, values[(t, _day(i))], e)


def test_sma_needs_a_full_window_of_present_closes(series):
    present = B.normalize_missing_prices(series)
    w = Window.partitionBy("ticker").orderBy("date")
    got = _by_key(present.select("ticker", "date", I.full_window_mean("close", 3, w).alias("m")), "m")
    for t, xs in SERIES.items():
        for i in range(len(xs)):
            frame = xs[max(0, i - 2): i + 1]
            full = len(frame) == 3 and not any(_missing(x) for x in frame)
            expected = sum(frame) / 3 if full else None
            assert _close(got[(t, _day(i))], expected), (t, i)


def test_daily_return_carries_the_last_close_and_guards_zero(series):
    got = _by_key(I.with_daily_return(B.normalize_missing_prices(series)), "daily_return")
    for t, xs in SERIES.items():
        last, prev_last = None, None
        for i, x in enumerate(xs):
            prev_last = last
            if not _missing(x):
                last = x
            if last is None or prev_last is None or prev_last == 0:
                expected = None
            else:
                expected = last / prev_last - 1
            assert _close(got[(t, _day(i))], expected), (t, i, got[(t, _day(i))], expected)


def test_rolling_stddev_is_sample_and_guarded(series):
    present = B.normalize_missing_prices(series)
    w = Window.partitionBy("ticker").orderBy("date")
    got = _by_key(present.select("ticker", "date", I.full_window_stddev("close", 4, w).alias("s")), "s")
    for t, xs in SERIES.items():
        for i in range(len(xs)):
            frame = xs[max(0, i - 3): i + 1]
            full = len(frame) == 4 and not any(_missing(x) for x in frame)
            expected = float(np.std(frame, ddof=1)) if full else None
            assert _close(got[(t, _day(i))], expected, 1e-7), (t, i)


def test_latest_delivery_wins_and_copies_collapse(spark):
    # Three deliveries of one day (two of them identical copies) and a NaN close.
    rows = [
        ("AAA", _day(0), 1.0, 1.0, 1.0, 1.0, 10, dt.datetime(2024, 1, 2, 0, 0)),
        ("AAA", _day(0), 2.0, 2.0, 2.0, 2.0, 20, dt.datetime(2024, 1, 3, 0, 0)),
        ("AAA", _day(0), 2.0, 2.0, 2.0, 2.0, 20, dt.datetime(2024, 1, 3, 0, 0)),
        ("AAA", _day(1), 3.0, 3.0, 3.0, NAN, None, dt.datetime(2024, 1, 3, 0, 0)),
    ]
    stored = spark.createDataFrame(
        rows, "ticker string, date date, open double, high double, low double, close double, "
              "volume bigint, loaded_at timestamp",
    )
    merged = {r["date"]: r for r in B.current_bars(stored).collect()}
    assert len(merged) == 2
    assert merged[_day(0)]["close"] == 2.0 and merged[_day(0)]["volume"] == 20
    assert merged[_day(1)]["close"] is None and merged[_day(1)]["open"] == 3.0


def _labeled_rows():
    # Uneven tickers (code-point order puts "A" < "B" < "a"), gaps in dates.
    rows = []
    for t, n, start in (("B", 7, 0), ("a", 3, 4), ("A", 11, 2), ("C", 1, 20)):
        rows += [(t, _day(start + 2 * i)) for i in range(n)]
    return rows


def test_positional_split_takes_the_first_rows_in_panel_order(spark):
    rows = _labeled_rows()
    labeled = spark.createDataFrame(rows, "ticker string, date date")
    got = {(r["ticker"], r["date"]): (r["position"], r["split"]) for r in S.split_positional(labeled).collect()}
    ordered = sorted(rows)
    cut = math.floor(0.8 * len(rows))
    for pos, key in enumerate(ordered, start=1):
        assert got[key] == (pos, "train" if pos <= cut else "test")


def test_chronological_split_uses_one_boundary_date(spark):
    rows = _labeled_rows()
    labeled = spark.createDataFrame(rows, "ticker string, date date")
    got = {(r["ticker"], r["date"]): r["split"] for r in S.split_chronological(labeled).collect()}
    cut = math.floor(0.8 * len(rows))
    dates = sorted({d for _, d in rows})
    train_dates = {d for d in dates if sum(1 for _, e in rows if e <= d) <= cut}
    assert got == {k: ("train" if k[1] in train_dates else "test") for k in rows}


def test_approximate_date_split_stays_within_bounds(spark):
    rng = np.random.default_rng(3)
    rows = [(f"T{t:03d}", _day(int(d))) for t in range(40) for d in sorted(set(rng.integers(0, 900, 60)))]
    labeled = spark.createDataFrame(rows, "ticker string, date date")
    got = S.split_chronological_approx(labeled).collect()
    train = [r["date"] for r in got if r["split"] == "train"]
    test = [r["date"] for r in got if r["split"] == "test"]
    n = len(rows)
    assert len(got) == n and max(train) < min(test)
    assert math.floor(0.79 * n) <= len(train) <= math.ceil(0.81 * n)


def test_return_percentiles_rank_within_one_percent(spark):
    rng = np.random.default_rng(11)
    # One ticker holds most rows; one has a single return, one only nulls.
    values = {"HOT": rng.normal(0, 0.02, 20_000).tolist(), "ONE": [0.5], "TIE": [0.0] * 30 + [0.1] * 10}
    rows = [(t, float(v)) for t, vs in values.items() for v in vs] + [("NUL", None), ("HOT", None)]
    df = spark.createDataFrame(rows, "ticker string, daily_return double")
    got = {r["ticker"]: r for r in ST.return_percentiles(df).collect()}
    assert set(got) == {"HOT", "ONE", "TIE"}
    for t, vs in values.items():
        s = sorted(vs)
        n = len(s)
        assert got[t]["n"] == n
        for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert s[lo - 1] <= got[t][name] <= s[hi - 1], (t, name)


def test_next_feature_close_skips_rows_before_warm_up_and_gaps(spark):
    from candela.operators import labeling as L

    # sma_50 stands for "past warm-up": absent at the start and again after a gap.
    marks = {"AAA": [None, None, 1.0, 1.0, None, None, 1.0, 1.0, None], "BBB": [None, 1.0], "CCC": [None]}
    rows = [(t, _day(i), 10.0 + i, m) for t, ms in marks.items() for i, m in enumerate(ms)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double, sma_50 double")
    got = _by_key(L.with_next_feature_close(df), "next_close")
    for t, ms in marks.items():
        for i in range(len(ms)):
            later = [10.0 + j for j in range(i + 1, len(ms)) if ms[j] is not None]
            assert got[(t, _day(i))] == (later[0] if later else None), (t, i)
    labeled = L.label_by_next_close(df.filter("sma_50 IS NOT NULL").join(
        L.with_next_feature_close(df).select("ticker", "date", "next_close"), ["ticker", "date"]), trim=True)
    assert sorted((r["ticker"], r["date"], r["target"]) for r in labeled.collect()) == [
        ("AAA", _day(2), 1), ("AAA", _day(3), 1), ("AAA", _day(6), 1)]


def test_local_trading_day_matches_zoneinfo_across_dst_and_odd_offsets(spark):
    from zoneinfo import ZoneInfo

    from candela.functions.columns import local_day_in_zones

    utc = dt.timezone.utc
    instants = [
        dt.datetime(2024, 3, 10, 6, 59, 59, tzinfo=utc),   # New York, just before the spring change
        dt.datetime(2024, 3, 10, 7, 0, 0, tzinfo=utc),
        dt.datetime(2024, 11, 3, 3, 59, 59, tzinfo=utc),
        dt.datetime(2024, 11, 3, 4, 0, 0, tzinfo=utc),
        dt.datetime(2024, 6, 30, 18, 29, 59, tzinfo=utc),  # Kolkata midnight is 18:30 UTC
        dt.datetime(2024, 6, 30, 18, 30, 0, tzinfo=utc),
        dt.datetime(2024, 12, 31, 11, 15, 0, tzinfo=utc),  # Chatham is 13:45 ahead in summer
        dt.datetime(2024, 12, 31, 22, 59, 59, tzinfo=utc),
    ]
    zones = ["America/New_York", "Asia/Kolkata", "Pacific/Chatham", "Europe/Berlin"]
    rows = [(i, ts, z) for i, (ts, z) in enumerate((ts, z) for ts in instants for z in zones)]
    df = spark.createDataFrame(rows, "id int, ts timestamp, tz string")
    listed = zones[:3]  # Berlin is left out and takes the general form
    got = {r["id"]: r["day"] for r in
           df.select("id", local_day_in_zones(F.col("ts"), F.col("tz"), listed).alias("day")).collect()}
    assert len(got) == len(rows)
    for i, ts, z in rows:
        assert got[i] == ts.astimezone(ZoneInfo(z)).date(), (ts, z, got[i])


def test_ema_matches_the_recursion_on_random_series_with_gaps(spark):
    rng = np.random.default_rng(2024)
    series = {}
    for t in range(50):
        n = int(rng.integers(1, 300))
        closes = (100 + np.cumsum(rng.normal(0, 1, n))).tolist()
        holes = rng.random(n) < rng.choice([0.0, 0.05, 0.3, 0.8])
        # Long runs of missing closes, and an occasional zero close.
        if n > 40 and rng.random() < 0.5:
            start = int(rng.integers(0, n - 30))
            holes[start:start + int(rng.integers(5, 30))] = True
        series[f"R{t:02d}"] = [
            (None if rng.random() < 0.5 else NAN) if h else (0.0 if rng.random() < 0.01 else c)
            for c, h in zip(closes, holes)
        ]
    rows = [(t, _day(i), x) for t, xs in series.items() for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    spans = (10, 20, 50)
    got = {(r["ticker"], r["date"]): r for r in I.with_ema(df, spans=spans).collect()}
    for t, xs in series.items():
        for span in spans:
            for i, e in enumerate(ema_by_hand(xs, span)):
                assert _close(got[(t, _day(i))][f"ema_{span}"], e), (t, i, span)


def test_window_indicators_match_plain_python_on_random_series(spark):
    rng = np.random.default_rng(7)
    series = {}
    for t in range(30):
        n = int(rng.integers(1, 200))
        closes = (50 + np.cumsum(rng.normal(0, 1, n))).tolist()
        holes = rng.random(n) < rng.choice([0.0, 0.02, 0.2])
        series[f"W{t:02d}"] = [None if h else (0.0 if rng.random() < 0.01 else c) for c, h in zip(closes, holes)]
    rows = [(t, _day(i), x) for t, xs in series.items() for i, x in enumerate(xs)]
    got = {(r["ticker"], r["date"]): r for r in I.window_indicators(
        spark.createDataFrame(rows, "ticker string, date date, close double")).collect()}

    def full_mean(window):
        return sum(window) / len(window) if not any(_missing(x) for x in window) else None

    for t, xs in series.items():
        returns, last, prev = [], None, None
        for x in xs:
            prev, last = last, (x if not _missing(x) else last)
            returns.append(None if last is None or prev is None or prev == 0 else last / prev - 1)
        for i in range(len(xs)):
            row = got[(t, _day(i))]
            for n in (10, 20, 50):
                expected = full_mean(xs[i - n + 1: i + 1]) if i >= n - 1 else None
                assert _close(row[f"sma_{n}"], expected), (t, i, n)
            assert _close(row["daily_return"], returns[i]), (t, i)
            frame = returns[i - 19: i + 1] if i >= 19 else []
            vol = float(np.std(frame, ddof=1)) if len(frame) == 20 and None not in frame else None
            assert _close(row["volatility_20"], vol, 1e-7), (t, i)


def test_splits_match_plain_python_on_random_panels(spark):
    rng = np.random.default_rng(99)
    rows = []
    for t in range(40):
        days = sorted(set(rng.integers(0, 400, int(rng.integers(1, 60))).tolist()))
        rows += [(f"T{int(rng.integers(0, 1000)):03d}-{t}", _day(d)) for d in days]
    labeled = spark.createDataFrame(rows, "ticker string, date date")
    n = len(rows)
    cut = math.floor(0.8 * n)

    positional = {(r["ticker"], r["date"]): (r["position"], r["split"]) for r in S.split_positional(labeled).collect()}
    for pos, key in enumerate(sorted(rows), start=1):
        assert positional[key] == (pos, "train" if pos <= cut else "test")

    chronological = {(r["ticker"], r["date"]): r["split"] for r in S.split_chronological(labeled).collect()}
    dates = sorted({d for _, d in rows})
    cumulative, train_dates = 0, set()
    for d in dates:
        cumulative += sum(1 for _, e in rows if e == d)
        if cumulative <= cut:
            train_dates.add(d)
    assert chronological == {k: ("train" if k[1] in train_dates else "test") for k in rows}
