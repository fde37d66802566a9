"""Streaming jobs that keep the bar and feature tables current while data arrives.

Each job reads a folder of parquet files as a stream (files added to it later are
picked up by the next trigger) and writes to month-partitioned parquet tables through
``foreachBatch``. Progress is recorded in the stream's checkpoint folder; a restart
with the same checkpoint resumes at the first batch not yet committed. Every batch is
first staged, then merged into the partitions it touches (see
``sources.partitioned_table``); the merges are idempotent, so a replayed batch neither
loses nor doubles rows.

- ``bar_upsert_stream``: bar deliveries -> one current row per (ticker, date), the
  delivery with the greatest ``loaded_at``. The merge compares ``loaded_at``, so a
  delivery that arrives after a newer one does not replace it, in any arrival order.
- ``daily_bars_stream``: trade feed -> daily bars per ticker and local trading day.
  Trades are kept on disk by month, below the checkpoint, and every batch computes
  the bars of its own tickers and days again, so no state grows in memory.
- ``technical_features_stream``: bar deliveries -> the merged bar table and the
  technical feature table. New days continue from a stored indicator state. A late or
  revised bar changes its own and later feature rows of that ticker; those rows are
  recomputed and replaced, other tickers' rows and earlier dates are not touched.
- ``direction_predictions_stream``: the same, with a fitted model's prediction for each row.
- ``training_set_stream``: the same, with each row's label once the next row exists.
- ``prediction_metrics_stream``: predictions rated per day as their outcomes arrive.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from candela.functions.columns import finite_or_null
from candela.operators import bars as B
from candela.operators import indicators as I
from candela.operators import trades as TR
from candela.operators.labeling import complete_cases
from candela.operators.metrics import metrics_so_far
from candela.operators.models import predict
from candela.schemas import (
    DAILY_BARS, FEATURES, INDICATOR_STATE, LABELED_FEATURES, OHLCV, PREDICTION_METRICS, PREDICTION_OUTCOMES, PREDICTIONS,
    TECHNICAL_FEATURES, TRADES,
)
from candela.session import checkpoint_dir
from candela.sources import partitioned_table as PT
from candela.sources.bar_store import current_version_path, overwrite_atomically

BAR_TABLE_COLUMNS = DAILY_BARS.fieldNames()


def stage_batch(spark: SparkSession, batch: DataFrame, staging: str) -> tuple[DataFrame, str]:
    """Write rows once to a fresh folder below ``staging`` and read them back.

    The rows are computed a single time per attempt. A replayed epoch computes them again
    and never picks up what another run left behind.
    Returns (rows, their folder).
    """
    incoming = f"{staging}/incoming-{uuid.uuid4().hex}"
    batch.write.parquet(incoming)
    return spark.read.schema(batch.schema).parquet(incoming), incoming


def _staging(checkpoint_location: str, epoch_id: int) -> str:
    """Where one stream stages an epoch; below its checkpoint, so no other stream's copies are there."""
    return f"{checkpoint_location.rstrip('/')}/staged/epoch-{epoch_id}"


def merge_latest_deliveries(spark: SparkSession, deliveries: DataFrame, table_dir: str, staging: str) -> list[str]:
    """Upsert bar deliveries: per (ticker, date) the row with the greatest ``loaded_at`` stays.

    Reads only the months the deliveries fall in. Returns those months.
    """
    months = PT.distinct_months(deliveries)
    if not months:
        return months

    def merged() -> DataFrame:
        stored = PT.read_partitions(spark, table_dir, DAILY_BARS, months).drop(PT.PARTITION)
        both = stored.unionByName(deliveries.select(*BAR_TABLE_COLUMNS))
        return PT.with_month(B.latest_bars(both))

    PT.commit_epoch(spark, table_dir, staging, merged)
    return months


def replace_keys(spark: SparkSession, rows: DataFrame, keys: DataFrame, table_dir: str, staging: str, schema) -> None:
    """Replace what the table holds for ``keys`` (ticker, date) by ``rows``; a key without a row goes."""
    months = PT.distinct_months(keys)

    def merged() -> DataFrame:
        stored = PT.read_partitions(spark, table_dir, schema, months)
        kept = stored.join(keys, ["ticker", "date"], "left_anti")
        return kept.unionByName(PT.with_month(rows.select(*schema.fieldNames())))

    PT.commit_epoch(spark, table_dir, staging, merged, months)


def _file_stream(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run(stream: DataFrame, handler, checkpoint_location: str, output_mode: str = "append",
         query_name: str | None = None) -> None:
    """Process everything available now (in as many batches as the source allows), then stop."""
    writer = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def bar_upsert_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_location: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge bar deliveries arriving as files in ``source_dir`` into the keyed bar table."""
    deliveries = _file_stream(spark, source_dir, DAILY_BARS, max_files_per_trigger)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        staging = _staging(checkpoint_location, epoch_id)
        rows, incoming = stage_batch(spark, batch, staging)
        merge_latest_deliveries(spark, rows, table_dir, staging)
        PT.remove_path(spark, incoming)

    _run(deliveries, handle, checkpoint_location)
    return PT.read_table(spark, table_dir, DAILY_BARS)


def daily_bars_stream(spark: SparkSession, source_dir: str, listings: DataFrame, exchanges: DataFrame,
                      table_dir: str, checkpoint_location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Build the daily bar table from trade files arriving in ``source_dir``.

    Each batch adds its trades to the stream's log, stored by month and sorted by trading
    day, and computes the bars it touches again from the log's rows of those days. A replayed
    batch adds its trades a second time, which changes nothing: of a trade id only the
    earliest received copy counts.
    """
    trades = _file_stream(spark, source_dir, TRADES, max_files_per_trigger)
    log = f"{checkpoint_location.rstrip('/')}/trades"
    logged = StructType([*TRADES.fields, StructField("date", DateType()), StructField(PT.PARTITION, StringType())])

    def handle(batch: DataFrame, epoch_id: int) -> None:
        staging = _staging(checkpoint_location, epoch_id)
        dated = TR.with_local_day(batch, listings, exchanges).withColumnRenamed("day", "date").filter("date is not null")
        touched, keys = stage_batch(spark, dated.select("ticker", "date").distinct(), staging)
        days = [r[0] for r in touched.select("date").distinct().collect()]
        if days:
            # Rebalancing splits a busy month over several tasks and files.
            added = PT.with_month(dated).select(*logged.fieldNames()).hint("rebalance", PT.PARTITION)
            added.sortWithinPartitions(PT.PARTITION, "date").write.mode("append").partitionBy(PT.PARTITION).parquet(log)
            months = sorted({day.strftime("%Y-%m") for day in days})
            known = spark.read.schema(logged).parquet(log).filter(F.col(PT.PARTITION).isin(months) & F.col("date").isin(days))
            known = known.join(touched, ["ticker", "date"], "left_semi")
            first = TR.with_trading_day(TR.trade_dedup(known), listings, exchanges)
            rows, bars = stage_batch(spark, TR.daily_bars_from_trades(first), staging)
            replace_keys(spark, rows, touched, table_dir, staging, OHLCV)
            PT.remove_path(spark, bars)
        PT.remove_path(spark, keys)

    _run(trades, handle, checkpoint_location)
    return PT.read_table(spark, table_dir, OHLCV)


def changed_closes(spark: SparkSession, deliveries: DataFrame, bar_table_dir: str) -> DataFrame:
    """``ticker, since``: the first day of each ticker whose close the deliveries add or change.

    Copies, outdated deliveries and revisions of other values change no indicator.
    """
    stored = PT.read_partitions(spark, bar_table_dir, DAILY_BARS, PT.distinct_months(deliveries)).select(
        "ticker", "date", finite_or_null(F.col("close")).alias("old"), F.col("loaded_at").alias("old_load")
    )
    both = B.latest_bars(deliveries).join(stored, ["ticker", "date"], "left")
    newer = (F.col("loaded_at") > F.col("old_load")) & ~finite_or_null(F.col("close")).eqNullSafe(F.col("old"))
    return both.filter(F.col("old_load").isNull() | newer).groupBy("ticker").agg(F.min("date").alias("since"))


def indicators_since(spark: SparkSession, bar_table_dir: str, since: DataFrame, state: DataFrame | None) -> DataFrame:
    """Rows of ``indicators_after`` for the tickers in ``since``, from at least their ``since`` on.

    A ticker whose changes are all later than its state continues from it, and only those
    bars are read. One with a late or revised bar is computed over its whole series.
    """
    bars = PT.read_partitions(spark, bar_table_dir, DAILY_BARS)
    if state is None:
        return I.indicators_after(None, B.current_bars(bars.drop(PT.PARTITION).join(since, "ticker", "left_semi")))
    ends = state.groupBy("ticker").agg(F.max("date").alias("last"))
    placed = since.join(ends, "ticker", "left").withColumn("goes_on", F.coalesce(F.col("since") > F.col("last"), F.lit(False)))
    placed = placed.checkpoint()
    onward, again = placed.filter("goes_on"), placed.filter("not goes_on").select("ticker")
    first = onward.agg(F.min("since")).first()[0]
    parts = []
    if first is not None:
        recent = bars.filter((F.col(PT.PARTITION) >= first.strftime("%Y-%m")) & (F.col("date") >= F.lit(first)))
        parts.append(recent.join(onward.select("ticker", "last"), "ticker").filter("date > last").drop("last"))
    if not again.isEmpty():
        parts.append(bars.join(again, "ticker", "left_semi"))
    rows = reduce(DataFrame.unionByName, parts).drop(PT.PARTITION)
    return I.indicators_after(state.join(onward, "ticker", "left_semi"), B.current_bars(rows))


def replace_rows_since(spark: SparkSession, fresh: DataFrame, since: DataFrame, table_dir: str, staging: str,
                       schema: StructType = TECHNICAL_FEATURES) -> None:
    """Replace, per affected ticker, every stored row dated ``since`` or later by ``fresh``.

    Rows that no longer qualify (say a revised close is now missing) are removed. Only
    the months holding replaced or new rows are rewritten.
    """
    first = since.agg(F.min("since")).first()[0]
    if first is None:
        return
    first_month = first.strftime("%Y-%m")
    stored_after = PT.read_partitions(spark, table_dir, schema).filter(F.col(PT.PARTITION) >= first_month)
    replaced = stored_after.join(since, "ticker", "inner").filter(F.col("date") >= F.col("since"))
    months = sorted(set(PT.distinct_months(fresh)) | set(PT.distinct_months(replaced)))
    if not months:
        return

    def merged() -> DataFrame:
        stored = PT.read_partitions(spark, table_dir, schema, months)
        kept = stored.join(since, "ticker", "left").filter(F.col("since").isNull() | (F.col("date") < F.col("since")))
        return kept.drop("since").unionByName(PT.with_month(fresh.select(*schema.fieldNames())))

    PT.commit_epoch(spark, table_dir, staging, merged, months)


def start_from_history(spark: SparkSession, history: DataFrame, bar_table_dir: str, checkpoint_location: str) -> None:
    """Give a stream of later bars the stored history and its indicator state, once.

    The merged table has one row per (ticker, date), and only the state's rows are written.
    """
    states = _states(checkpoint_location)
    if not PT.exists(spark, states):
        merge_latest_deliveries(spark, history, bar_table_dir, _staging(checkpoint_location, -1))
        bars = B.normalize_missing_prices(PT.read_table(spark, bar_table_dir, DAILY_BARS))
        overwrite_atomically(spark, I.indicator_state(I.indicators_after(None, bars)), states)


def _states(checkpoint_location: str) -> str:
    return f"{checkpoint_location.rstrip('/')}/indicator-state"


def follow_features(spark: SparkSession, source_dir: str, bar_table_dir: str, checkpoint_location: str,
                    publish: Callable[[DataFrame, DataFrame, str], None], max_files_per_trigger: int | None = None) -> None:
    """Merge bar deliveries as they arrive and hand every batch's feature rows to ``publish``.

    ``publish(fresh, since, staging)`` gets, for each ticker in ``since`` (ticker, since), all of
    its feature rows with their close from that day on; it must leave the same after a second call. The
    indicator state of all tickers is kept below the checkpoint, so a batch of new days reads
    no older bars. What a batch changes is written down before the bars are merged: a replay
    after a stop could no longer tell.
    """
    deliveries = _file_stream(spark, source_dir, DAILY_BARS, max_files_per_trigger)
    states = _states(checkpoint_location)
    checkpoint_dir(spark)
    own: list[str] = []  # state versions of this run that a newer one has replaced

    def handle(batch: DataFrame, epoch_id: int) -> None:
        staging = _staging(checkpoint_location, epoch_id)
        rows, incoming = stage_batch(spark, batch, staging)
        changes = f"{staging}/changes"
        noted = not PT.exists(spark, f"{changes}/_SUCCESS")
        if noted:
            changed_closes(spark, rows, bar_table_dir).write.mode("overwrite").parquet(changes)
        since = spark.read.schema("ticker string, since date").parquet(changes)
        merge_latest_deliveries(spark, rows, bar_table_dir, f"{staging}/bars")
        if not since.isEmpty():
            state = None
            if PT.exists(spark, states):
                state = spark.read.schema(INDICATOR_STATE).parquet(current_version_path(spark, states))
            known, indicators = stage_batch(spark, indicators_since(spark, bar_table_dir, since, state), staging)
            features = I.technical_features(known.filter("not known"), keep=("close",))
            fresh = features.join(since, "ticker").filter(F.col("date") >= F.col("since")).drop("since")
            publish(fresh, since, f"{staging}/published")
            after = I.indicator_state(known)
            if state is not None:
                after = after.unionByName(state.join(since, "ticker", "left_anti"))
            own.append(overwrite_atomically(spark, after, states))
            PT.remove_path(spark, indicators)
            while len(own) > 1:
                PT.remove_path(spark, own.pop(0))
        if noted:
            PT.remove_path(spark, changes)
        PT.remove_path(spark, incoming)

    _run(deliveries, handle, checkpoint_location)


def technical_features_stream(spark: SparkSession, source_dir: str, bar_table_dir: str, feature_table_dir: str,
                              checkpoint_location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the merged bar table and the technical feature table current as deliveries arrive."""
    def publish(fresh: DataFrame, since: DataFrame, staging: str) -> None:
        replace_rows_since(spark, fresh, since, feature_table_dir, staging)

    follow_features(spark, source_dir, bar_table_dir, checkpoint_location, publish, max_files_per_trigger)
    return PT.read_table(spark, feature_table_dir, TECHNICAL_FEATURES)


def direction_predictions_stream(spark: SparkSession, source_dir: str, model: PipelineModel, bar_table_dir: str,
                                 prediction_table_dir: str, checkpoint_location: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a table of next-day predictions current: one for each complete feature row.

    A late or revised bar corrects its ticker's predictions from that day on.
    """
    def publish(fresh: DataFrame, since: DataFrame, staging: str) -> None:
        scored = predict(model, complete_cases(fresh), keep=("ticker", "date"))
        replace_rows_since(spark, scored, since, prediction_table_dir, staging, PREDICTIONS)

    follow_features(spark, source_dir, bar_table_dir, checkpoint_location, publish, max_files_per_trigger)
    return PT.read_table(spark, prediction_table_dir, PREDICTIONS)


def relabeled_since(stored: DataFrame, fresh: DataFrame, since: DataFrame) -> DataFrame:
    """``fresh`` feature rows with their ``target``, and the stored row before them with its new one.

    A row's label is whether its ticker's next feature row closes higher, so the last row
    waits without one.
    """
    columns = [c for c in stored.columns if c != "target"]
    earlier = stored.join(since, "ticker").filter(F.col("date") < F.col("since")).groupBy("ticker").agg(
        *[F.max_by(c, "date").alias(c) for c in columns if c not in ("ticker", "date")], F.max("date").alias("date")
    )
    following = F.lead("close").over(Window.partitionBy("ticker").orderBy("date"))
    return earlier.select(*columns).unionByName(fresh.select(*columns)).withColumn(
        "target", F.when(following.isNotNull(), (following > F.col("close")).cast("int"))
    )


def replace_labeled_rows(spark: SparkSession, fresh: DataFrame, since: DataFrame, table_dir: str, staging: str,
                         schema: StructType) -> DataFrame:
    """Store ``fresh`` rows with their labels; returns ``ticker, since``, where rows changed."""
    rows = relabeled_since(PT.read_table(spark, table_dir, schema), fresh, since).checkpoint()
    first = rows.groupBy("ticker").agg(F.min("date").alias("since"))
    changed = since.unionByName(first).groupBy("ticker").agg(F.min("since").alias("since")).checkpoint()
    replace_rows_since(spark, rows, changed, table_dir, staging, schema)
    return changed


def training_set_stream(spark: SparkSession, source_dir: str, bar_table_dir: str, labeled_table_dir: str,
                        checkpoint_location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the labeled training rows current; a row enters once its ticker's next one exists."""
    def publish(fresh: DataFrame, since: DataFrame, staging: str) -> None:
        replace_labeled_rows(spark, fresh, since, labeled_table_dir, staging, LABELED_FEATURES)

    follow_features(spark, source_dir, bar_table_dir, checkpoint_location, publish, max_files_per_trigger)
    labeled = PT.read_table(spark, labeled_table_dir, LABELED_FEATURES).filter("target is not null")
    return complete_cases(labeled).select("ticker", "date", *FEATURES, "target")


def prediction_metrics_stream(spark: SparkSession, source_dir: str, model: PipelineModel, bar_table_dir: str,
                              outcome_table_dir: str, metric_table_dir: str, checkpoint_location: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the model's daily metrics current: a prediction counts once its outcome arrives.

    The outcome comes with the ticker's next feature row, which may be days later, and a
    revised bar may change predictions and outcomes already counted. So both are stored by
    ticker and date, and the metrics of the months a batch touches are counted again.
    """
    def publish(fresh: DataFrame, since: DataFrame, staging: str) -> None:
        scored = predict(model, complete_cases(fresh), keep=("ticker", "date")).drop("probability")
        rows = fresh.select("ticker", "date", "close").join(scored, ["ticker", "date"], "left")
        changed = replace_labeled_rows(spark, rows, since, outcome_table_dir, f"{staging}/outcomes", PREDICTION_OUTCOMES)
        later = F.col(PT.PARTITION) >= changed.agg(F.min("since")).first()[0].strftime("%Y-%m")
        tables = ((outcome_table_dir, PREDICTION_OUTCOMES), (metric_table_dir, PREDICTION_METRICS))
        months = sorted({m for t in tables for m in PT.distinct_months(PT.read_partitions(spark, *t).filter(later))})
        if months:
            PT.commit_epoch(spark, metric_table_dir, f"{staging}/metrics", lambda: PT.with_month(
                metrics_so_far(PT.read_partitions(spark, outcome_table_dir, PREDICTION_OUTCOMES, months))
            ), months)

    follow_features(spark, source_dir, bar_table_dir, checkpoint_location, publish, max_files_per_trigger)
    return PT.read_table(spark, metric_table_dir, PREDICTION_METRICS)
