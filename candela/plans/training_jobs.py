"""Training-set, split, metric and model jobs over the stored bar table.

The feature rows carry their merged bar's close from the indicator pass, which is
exactly the (ticker, date) equi-join of the feature table with the merged bars,
without a second shuffle. ``features_join_bars`` and the model comparisons perform
the stored-table join explicitly.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import bars as B
from candela.operators import indicators as I
from candela.operators import labeling as L
from candela.operators import metrics as M
from candela.operators import models as ML
from candela.operators import splits as S
from candela.schemas import FEATURES
from candela.session import checkpoint_dir
from candela.sources.tables import read_table


def _merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.current_bars(read_table(spark, tables_dir, "daily_bars"))


def joined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with their merged bar's close and the next feature row's close."""
    windows = L.with_next_feature_close(I.window_indicators(_merged(spark, tables_dir)))
    return I.technical_features(I.with_ema(windows), keep=("close", L.NEXT_CLOSE))


def labeled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.training_set(joined_rows(spark, tables_dir))


def stored_labeled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labeled rows written once to the shared checkpoint folder.

    A split reads its rows twice (a count table and the rows it is joined back to).
    Written once, the indicator chain with its grouped map runs a single time.
    """
    return materialized(labeled_rows(spark, tables_dir))


def features_join_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows joined with every stored bar row of the same (ticker, date), repeats included."""
    stored = read_table(spark, tables_dir, "daily_bars")
    features = I.technical_features(I.indicators(B.current_bars(stored)))
    return L.join_features_with_bars(features, stored)


def direction_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.label_by_next_close(joined_rows(spark, tables_dir)).select("ticker", "date", "close", "target")


def drop_last_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.label_by_next_close(joined_rows(spark, tables_dir), trim=True).select("ticker", "date", "target")


def complete_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labeled_rows(spark, tables_dir).select("ticker", "date", "target")


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labeled_rows(spark, tables_dir)


def panel_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.with_panel_position(stored_labeled_rows(spark, tables_dir)).select("ticker", "date", "position")


def positional_split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.split_positional(stored_labeled_rows(spark, tables_dir))


def split_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positional_split_rows(spark, tables_dir).select("ticker", "date", "split")


def split_chronological(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.split_chronological(stored_labeled_rows(spark, tables_dir)).select("ticker", "date", "split")


def split_chronological_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.split_chronological_approx(stored_labeled_rows(spark, tables_dir)).select("ticker", "date", "split")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, positives and date range per ticker in each part of the positional split."""
    rows = positional_split_rows(spark, tables_dir)
    return rows.groupBy("split", "ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("target").cast("bigint").alias("positives"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


# Metrics of the stand-in predictor on the positional split's test rows.

def fixed_rule_test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    test = positional_split_rows(spark, tables_dir).filter(F.col("split") == "test")
    return M.fixed_rule_predictions(test)


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.accuracy(fixed_rule_test_predictions(spark, tables_dir))


def precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.precision(fixed_rule_test_predictions(spark, tables_dir))


def recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.recall(fixed_rule_test_predictions(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.confusion_matrix(fixed_rule_test_predictions(spark, tables_dir))


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.evaluation_report(fixed_rule_test_predictions(spark, tables_dir))


def per_ticker_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.evaluation_report(fixed_rule_test_predictions(spark, tables_dir), group=("ticker",))


# Models.

def materialized(df: DataFrame) -> DataFrame:
    """Cut the lineage of a table that several fits and scores reuse.

    A reliable checkpoint in the shared ``spark.checkpoint.dir`` survives the loss of
    executors; the rows are written once and read back by every later step.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def split_for_training(spark: SparkSession, tables_dir: str, mode: str = "positional",
                       labeled: DataFrame | None = None) -> DataFrame:
    labeled = stored_labeled_rows(spark, tables_dir) if labeled is None else labeled
    split = S.split_positional(labeled) if mode == "positional" else S.split_chronological(labeled)
    return materialized(split.select("ticker", "date", *FEATURES, "target", "split"))


def _train(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "train")


def _test(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "test")


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = split_for_training(spark, tables_dir)
    model = ML.fit_logistic_regression(_train(split))
    return ML.logistic_coefficients(spark, model)


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = split_for_training(spark, tables_dir)
    model = ML.fit_random_forest(_train(split))
    return ML.forest_importances(spark, model)


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = split_for_training(spark, tables_dir)
    model = ML.fit_logistic_regression(_train(split))
    return ML.predict(model, _test(split))


def compare_models(split: DataFrame) -> DataFrame:
    """Fit both models on the same train rows and report test metrics per model."""
    train = _train(split).persist(StorageLevel.MEMORY_AND_DISK)
    counts = ML.class_counts(train)
    lr = ML.fit_logistic_regression(train, counts=counts)
    rf = ML.fit_random_forest(train, counts=counts)
    test = _test(split)
    scored = ML.predict(lr, test).withColumn("model", F.lit(ML.LOGISTIC_REGRESSION)).unionByName(
        ML.predict(rf, test).withColumn("model", F.lit(ML.RANDOM_FOREST))
    )
    report = materialized(M.evaluation_report(scored))
    train.unpersist()
    return report


def stored_table_split(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    """The product's training flow: join the feature table with the bar table, label,
    trim, drop incomplete rows and split."""
    merged = _merged(spark, tables_dir)
    features = I.technical_features(I.indicators(merged))
    joined = L.join_features_with_bars(features, merged, bar_columns=("close",))
    labeled = materialized(L.training_set(joined))
    split = S.split_positional(labeled) if mode == "positional" else S.split_chronological(labeled)
    return materialized(split.select("ticker", "date", *FEATURES, "target", "split"))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_models(stored_table_split(spark, tables_dir, "positional"))


def chronological_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_models(stored_table_split(spark, tables_dir, "chronological"))


def walk_forward_report(labeled: DataFrame, periods: int) -> DataFrame:
    """Test metrics of both models for each period, fitted afresh on all rows before it."""
    rows = materialized(S.walk_forward_periods(labeled, periods))
    scored = []
    for period in range(1, periods + 1):
        train, test = rows.filter(F.col("period") < period), rows.filter(F.col("period") == period)
        counts = ML.class_counts(train)
        for name, fit in ((ML.LOGISTIC_REGRESSION, ML.fit_logistic_regression), (ML.RANDOM_FOREST, ML.fit_random_forest)):
            predicted = ML.predict(fit(train, counts=counts), test, keep=("date", "period", "target"))
            scored.append(predicted.withColumns({"model": F.lit(name), "n_train": F.lit(counts[0]).cast("bigint")}))
    everything = reduce(DataFrame.unionByName, scored)
    spans = everything.groupBy("period", "model", "n_train").agg(
        F.min("date").alias("test_from"), F.max("date").alias("test_to"), F.count(F.lit(1)).alias("n_test"),
        F.sum("target").cast("bigint").alias("positives"),
    )
    report = M.evaluation_report(everything, group=("period", "model"))
    return materialized(spans.join(report, ["period", "model"]).select(
        "period", "model", "test_from", "test_to", "n_train", "n_test", "positives", "accuracy", "precision", "recall",
        "tn", "fp", "fn", "tp",
    ))


def walk_forward_evaluation(spark: SparkSession, tables_dir: str, periods: int = 5) -> DataFrame:
    """Do the models keep their accuracy? Each period is tested by models that know only earlier dates."""
    return walk_forward_report(labeled_rows(spark, tables_dir), periods)


def history_model(spark: SparkSession, history: DataFrame, folder: str) -> PipelineModel:
    """The regression fitted on all labeled rows of ``history`` (stored bars), saved in ``folder``."""
    def fit() -> PipelineModel:
        windows = L.with_next_feature_close(I.window_indicators(B.current_bars(history)))
        joined = I.technical_features(I.with_ema(windows), keep=("close", L.NEXT_CLOSE))
        return ML.fit_logistic_regression(materialized(L.training_set(joined)))

    return ML.stored_model(spark, folder, fit)


def predict_latest_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each ticker's latest feature row, when complete, with the fitted regression.

    The feature rows are written once; the training rows and the latest rows both come
    from that copy, so the indicator chain runs a single time.
    """
    joined = materialized(joined_rows(spark, tables_dir))
    split = split_for_training(spark, tables_dir, labeled=L.training_set(joined))
    model = ML.fit_logistic_regression(_train(split))
    latest = I.latest_feature_rows(joined)
    complete = L.complete_cases(latest)
    return ML.predict(model, complete, keep=("ticker", "date"))
