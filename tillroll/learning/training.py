"""Shared helpers for model training, persistence and evaluation."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillroll.sources.tables import create_small_dataframe
from tillroll.sources.versioned import CommitLog

log = logging.getLogger(__name__)

PRIOR_WEIGHT = 0.01
REGULARISATION = 0.001
# Used as maxIter so that only the convergence tolerance stops training.
UNLIMITED = 2**31 - 1


@dataclass(frozen=True)
class TrainingResult:
    """A model's stored predictions and evaluation metrics."""

    rows: DataFrame
    report: Mapping[str, float | None]


def save_report(
    df: DataFrame, report: Mapping[str, float | None], folder: str
) -> TrainingResult:
    """Log the report and append it to the report history under ``folder``."""
    report_log = CommitLog(df.sparkSession, f"{folder}/reports")
    report_log.add(dict(report), after=report_log.version)
    log.info("%s: %s", folder, json.dumps(report))
    return TrainingResult(df, report)


def with_prior_examples(
    train_df: DataFrame, defaults: Mapping[str, object]
) -> DataFrame:
    """Give each example weight 1 and add one low-weight row of ``defaults`` per label.

    This yields a usable model even when the training set is empty or has only one class.
    """
    prior_df = create_small_dataframe(
        train_df.sparkSession, [(0.0,), (1.0,)], "label double"
    ).withColumns(
        {
            name: lit(value)
            for name, value in {**defaults, "weight": PRIOR_WEIGHT}.items()
        }
    )
    return train_df.select("label", *defaults, lit(1.0).alias("weight")).unionByName(
        prior_df
    )


def fit_and_save(stages: Sequence, train_df: DataFrame, folder: str) -> PipelineModel:
    """Fit a pipeline of the given stages and save it as ``model`` under ``folder``."""
    model = Pipeline(stages=list(stages)).fit(train_df)
    model.write().overwrite().save(f"{folder}/model")
    return model


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], family: str, folder: str
) -> PipelineModel:
    """Fit and save a 'binomial' or 'gaussian' GLM of ``label`` that outputs ``prediction``.

    With few features, iteratively reweighted least squares converges in a few passes, whereas
    gradient methods need dozens.
    """
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        GeneralizedLinearRegression(
            family=family, regParam=REGULARISATION, weightCol="weight"
        ),
    ]
    return fit_and_save(
        stages, with_prior_examples(train_df, dict.fromkeys(feature_cols, 0.0)), folder
    )


def area_under_roc(df: DataFrame, label_col: str, score_col: str) -> float:
    """Compute the ROC AUC of ``score_col`` against the binary ``label_col``."""
    eval_df = df.select(col(label_col).cast("double"), col(score_col).cast("double"))
    return BinaryClassificationEvaluator(
        labelCol=label_col, rawPredictionCol=score_col
    ).evaluate(eval_df)
