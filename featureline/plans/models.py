"""Jobs that train outcome models on point-in-time training rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.ml import models as M
from featureline.plans import serving, training


def label_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains on as-of training rows (label ids not divisible by 5) with
    total_amount and event_type as features, and scores the held-out labels."""
    rows = M.trainable(training.asof_join(spark, tables_dir)).persist()
    model = M.fit(rows.where(~M.is_holdout(F.col("label_id"))))
    scored = M.score(model, rows.where(M.is_holdout(F.col("label_id"))))
    return scored.select("label_id", "score")


def online_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every entity of the online store with the features it is served now, by
    a model of the as-of training rows whose labels are not held out."""
    rows = M.trainable(training.asof_join(spark, tables_dir))
    model = M.fit(rows.where(~M.is_holdout(F.col("label_id"))))
    return M.score(model, serving.online_store(spark, tables_dir), keep=("entity_id", "total_amount", "event_type"))


def leakage_model_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much a model built on naive latest-value features overstates itself.

    The same model is trained on the same label split twice: on as-of features
    and on each entity's newest (possibly future) features. Each row gives the
    held-out AUC of one (training view, evaluation view) pair: the as-of model
    on as-of features, the naive model on naive features (what a leaky offline
    evaluation reports) and the naive model on as-of features (what it meets
    when served point-in-time values). ``overstatement`` is the naive model's
    offline AUC minus its AUC on as-of features. All use the same labels: those
    that have features in both views.
    """
    return model_gap(M.trainable(training.asof_join(spark, tables_dir)), M.trainable(training.latest_value_join(spark, tables_dir)))


def model_gap(asof: DataFrame, naive: DataFrame) -> DataFrame:
    """The comparison of :func:`leakage_model_gap` on trainable rows of both views."""
    spark = asof.sparkSession
    views = {"asof": asof.join(naive.select("label_id"), "label_id", "left_semi").persist(),
             "naive_latest": naive.join(asof.select("label_id"), "label_id", "left_semi").persist()}
    train = {n: v.where(~M.is_holdout(F.col("label_id"))) for n, v in views.items()}
    test = {n: v.where(M.is_holdout(F.col("label_id"))) for n, v in views.items()}
    fitted = {n: M.fit(t) for n, t in train.items()}
    pairs = [("asof", "asof"), ("naive_latest", "naive_latest"), ("naive_latest", "asof")]
    aucs = {(m, e): float(M.auc(M.score(fitted[m], test[e]))) for m, e in pairs}
    counts = {n: (train[n].count(), test[n].count()) for n in views}
    over = aucs[("naive_latest", "naive_latest")] - aucs[("naive_latest", "asof")]
    for v in views.values():
        v.unpersist()
    return spark.createDataFrame(
        [(m, e, counts[m][0], counts[e][1], aucs[(m, e)], over) for m, e in pairs],
        "trained_on string, evaluated_on string, train_rows bigint, test_rows bigint, test_auc double, "
        "overstatement double")
