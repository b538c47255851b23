"""Outcome classifiers on feature rows, and their held-out evaluation.

Training and scoring run as Spark ML pipelines: a vector of the feature columns
and a logistic regression fitted with distributed L-BFGS. Labels are split by a
deterministic rule on ``label_id`` so that the same label always lands in the
same split across runs.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_COLS = ["total_amount", "event_type"]
HOLDOUT_MODULUS = 5


def trainable(rows: DataFrame, feature_cols=FEATURE_COLS) -> DataFrame:
    """Rows with a key, a label time and every feature present. A null label can be
    scored, but ``fit`` leaves it out."""
    cond = F.col("entity_id").isNotNull() & F.col("label_ts").isNotNull()
    for c in feature_cols:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond).select("label_id", F.col("label").cast("double").alias("label"),
                                   *[F.col(c).cast("double").alias(c) for c in feature_cols])


def is_holdout(label_id: F.Column, modulus: int = HOLDOUT_MODULUS) -> F.Column:
    """Labels whose id is a multiple of ``modulus`` are held out for testing."""
    return F.pmod(label_id, F.lit(modulus)) == 0


def fit(train: DataFrame, feature_cols=FEATURE_COLS) -> PipelineModel:
    """Fits the feature assembler and a logistic regression on labelled rows."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    lr = LogisticRegression(labelCol="label", featuresCol="features", standardization=True, maxIter=100)
    return Pipeline(stages=[assembler, lr]).fit(train.where("label IS NOT NULL"))


def score(model: PipelineModel, rows: DataFrame, keep=("label_id", "label")) -> DataFrame:
    """The ``keep`` columns and ``score``, the modelled probability of label 1."""
    return model.transform(rows).select(*keep, vector_to_array("probability")[1].alias("score"))


def auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``score`` against ``label``."""
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score",
                                         metricName="areaUnderROC").evaluate(scored.where("label IS NOT NULL"))
