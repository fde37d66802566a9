"""Distribution summaries of per-ticker series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.05, 0.50, 0.95)


def return_percentiles(returns: DataFrame, value: str = "daily_return", key: str = "ticker",
                       quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key`` with the exact count ``n``.

    Null values are skipped; a key with no present value has no row.

    ``percentile_approx`` keeps a bounded sketch per key (its size grows with
    ``accuracy``, not with the rows), merged map-side, so a key holding most of the rows
    costs no more memory than any other. Rank error is at most ``n / accuracy``.
    """
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    agg = returns.filter(F.col(value).isNotNull()).groupBy(key).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, list(quantiles), accuracy).alias("qs"),
    )
    return agg.select(key, "n", *[F.col("qs")[i].alias(n) for i, n in enumerate(names)])
