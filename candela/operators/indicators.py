"""Technical indicators per ticker over a daily bar series.

The input is a merged series (``bars.current_bars``): at most one row per
(ticker, date), NaN already null. Windows count bars, not days. Every indicator
looks only backward.

Plan shape: one hash exchange on ``ticker`` and one sort on (ticker, date) feed the
simple moving averages, the carried-forward close and the return (one Window
operator), then the volatility (a second Window operator on the same ordering, no
new exchange or sort), then the exponential moving averages, whose recursion has no
window-frame form, as a fold over each ticker's bars that reuses the same partitioning. A
ticker's series is bounded by the calendar (one bar per trading day), not by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.columns import finite_or_null, safe_ratio_minus_one
from candela.schemas import EMA_SPANS, FEATURES, INDICATOR_STATE, SMA_WINDOWS, VOLATILITY_WINDOW

SEGMENT_BARS = 32


def _by_ticker(partition: str = "ticker", order: str = "date") -> Window:
    return Window.partitionBy(partition).orderBy(order)


def full_window_mean(value: str, n: int, w: Window) -> Column:
    """Mean over this row and the n-1 before it; null unless all n values are present."""
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(value).over(frame) == n, F.avg(value).over(frame))


def full_window_stddev(value: str, n: int, w: Window) -> Column:
    """Sample standard deviation (divisor n-1) over n rows; null unless all n are present."""
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(value).over(frame) == n, F.stddev_samp(value).over(frame))


def with_sma(bars: DataFrame, value: str = "close", windows=SMA_WINDOWS) -> DataFrame:
    w = _by_ticker()
    return bars.select("*", *[full_window_mean(value, n, w).alias(f"sma_{n}") for n in windows])


def with_daily_return(bars: DataFrame, value: str = "close", name: str = "daily_return") -> DataFrame:
    """Fractional change of the last known close: ``p / p_prev - 1``.

    ``p`` carries the latest present close forward; ``p_prev`` is ``p`` one bar earlier,
    taken as the last present close strictly before this bar so that both share one
    Window operator. A missing close therefore gives 0 on its bar; a zero previous close
    gives null.
    """
    w = _by_ticker()
    p = F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    p_prev = F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return bars.select("*", safe_ratio_minus_one(p, p_prev).alias(name))


def with_volatility(bars: DataFrame, returns: str = "daily_return", n: int = VOLATILITY_WINDOW) -> DataFrame:
    return bars.select("*", full_window_stddev(returns, n, _by_ticker()).alias(f"volatility_{n}"))


def _ema_steps(series: Column, value: str, spans, known: str | None) -> Column:
    """``ema_<span>`` for all spans and ``gap`` at every element of a series in date order.

    With ``a = 2/(span+1)`` and ``d = 1-a``, the previous average weighs ``d`` for every bar since
    the last present value, whose number before this bar is ``gap``, and the new value weighs
    ``a``. Elements flagged ``known`` pass on the averages and the gap that they carry.
    """
    names = [f"ema_{span}" for span in spans]
    carried = [known, "gap", *names] if known else []

    def state(gap: Column, averages: list[Column]) -> Column:
        return F.struct(gap.alias("gap"), *[ema.alias(name) for ema, name in zip(averages, names)])

    def read(bar: Column) -> Column:
        return F.struct(finite_or_null(bar[value]).alias("x"), *[bar[c].alias(c) for c in carried])

    def step(before: Column, bar: Column) -> Column:
        x, gap = bar["x"], before["gap"]
        averages = []
        for span, name in zip(spans, names):
            a = 2.0 / (span + 1)
            old = F.when(gap == 0, F.lit(1 - a)).otherwise(F.pow(F.lit(1 - a), gap + 1))
            averages.append((old * before[name] + a * x) / (old + a))
        after = F.when(x.isNull(), state(gap + 1, [before[name] for name in names])).when(
            before[names[0]].isNull(), state(F.lit(0), [x] * len(names))
        ).otherwise(state(F.lit(0), averages))
        return F.when(bar[known], state(bar["gap"], [bar[name] for name in names])).otherwise(after) if known else after

    # An array grows by copying, so bars are appended to a short segment and segments to the whole.
    segments = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(series) - 1) / SEGMENT_BARS).cast("int")),
        lambda i: F.transform(F.slice(series, i * SEGMENT_BARS + 1, F.lit(SEGMENT_BARS)), read),
    )
    start = state(F.lit(0), [F.lit(None).cast("double")] * len(names))

    def add_bar(steps: Column, bar: Column) -> Column:
        after = F.transform(F.slice(steps, -1, 1), lambda before: step(before, bar))
        return F.concat(steps, after)

    def add_segment(done: Column, segment: Column) -> Column:
        last = F.slice(F.element_at(done, -1), -1, 1)
        return F.concat(done, F.array(F.aggregate(segment, last, add_bar, lambda x: F.slice(x, F.lit(2), F.size(x) - 1))))

    steps = F.flatten(F.aggregate(segments, F.array(F.array(start)), add_segment))
    return F.slice(steps, F.lit(2), F.size(series))


def with_ema(bars: DataFrame, value: str = "close", spans=EMA_SPANS, partition: str = "ticker",
             order: str = "date", known: str | None = None) -> DataFrame:
    """Add ``ema_<span>`` for each span and, with ``known``, ``gap``.

    The recursion runs over a ticker's bars as one array, which the calendar bounds. Placed
    after the windows, the grouping reuses their exchange, and filters on the ticker pass
    through it to the scan. Rows whose ``known`` column is true carry these columns already.
    """
    added = [f"ema_{span}" for span in spans] + (["gap"] if known else [])
    columns = [c for c in bars.columns if c not in added]
    rest = [c for c in bars.columns if c not in (partition, order)]
    grouped = bars.groupBy(partition).agg(F.sort_array(F.collect_list(F.struct(order, *rest))).alias("_series"))
    rows = grouped.withColumn("_steps", _ema_steps(F.col("_series"), value, spans, known)).select(
        partition, F.explode(F.arrays_zip("_series", "_steps")).alias("_bar")
    )
    return rows.select(
        *[F.col(partition) if c == partition else F.col(f"_bar._series.{c}").alias(c) for c in columns],
        *[F.col(f"_bar._steps.{name}").alias(name) for name in added],
    )


def window_indicators(bars: DataFrame) -> DataFrame:
    """Simple moving averages, daily return and volatility: the indicators that window
    frames express, in two Window operators over one exchange and one sort."""
    return with_volatility(with_daily_return(with_sma(bars)))


def indicators(bars: DataFrame) -> DataFrame:
    """Every bar with its eight indicators; warm-up rows carry nulls and none is filtered."""
    return with_ema(window_indicators(bars))


def indicators_after(state: DataFrame | None, bars: DataFrame) -> DataFrame:
    """Indicators of ``bars`` (ticker, date, close) that continue from a stored ``state``.

    The result also holds the state's own rows, flagged ``known``; ``indicator_state`` takes the
    next state from it. A ticker without state starts with its first bar. All bars must be
    later than their ticker's state.
    """
    carried = ["daily_return", *[f"ema_{span}" for span in EMA_SPANS], "gap"]
    rows = bars.select("ticker", "date", "close", F.lit(False).alias("known")).withColumns(
        {c: F.lit(None).cast(INDICATOR_STATE[c].dataType) for c in carried}
    )
    if state is not None:
        rows = rows.unionByName(state.withColumn("known", F.lit(True)))
    moved = with_daily_return(with_sma(rows), name="_return")
    returns = F.when(F.col("known"), F.col("daily_return")).otherwise(F.col("_return"))
    return with_ema(with_volatility(moved.withColumn("daily_return", returns).drop("_return")), known="known")


def indicator_state(rows: DataFrame) -> DataFrame:
    """The rows of ``indicators_after`` that bars after them need: each ticker's last 49, and
    its last known close if that is older. The averages hold everything before."""
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("date"))
    so_far = newest_first.rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.withColumns({"_place": F.row_number().over(newest_first), "_closes": F.count("close").over(so_far)})
    last_close = F.col("close").isNotNull() & (F.col("_closes") == 1)
    return numbered.filter((F.col("_place") < max(SMA_WINDOWS)) | last_close).select(*INDICATOR_STATE.fieldNames())


def technical_features(indicator_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows past the 50-bar warm-up (``sma_50`` present): keys and the eight features.

    The filter runs after the indicators, so the dropped warm-up bars still feed the EMA.
    ``keep`` names extra columns to carry along, such as the bar's close.
    """
    return indicator_rows.filter(F.col("sma_50").isNotNull()).select("ticker", "date", *FEATURES, *keep)


def latest_feature_rows(features: DataFrame) -> DataFrame:
    """Each ticker's most recent feature row (greatest date); tickers without rows are absent.

    A per-ticker ``max_by`` aggregate with a map-side partial: no sort of the feature rows.
    """
    latest = features.groupBy("ticker").agg(
        F.max("date").alias("date"), *[F.max_by(f, "date").alias(f) for f in FEATURES]
    )
    return latest.select("ticker", "date", *FEATURES)
