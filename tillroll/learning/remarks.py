"""Text classifier for staff remarks versus product names, as an alternative to keyword matching."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from tillroll.functions.money import sum_or_zero
from tillroll.functions.text import is_problematic
from tillroll.learning.training import (
    UNLIMITED,
    TrainingResult,
    fit_and_save,
    save_report,
    with_prior_examples,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import store

HOLDOUT_FRACTION = 0.2
NUM_HASHED_FEATURES = 2**16
# Training stops when the gradient or recent improvement is this small relative to the loss.
TOLERANCE = 1e-4

# Character 4-grams over the whole text, which are robust to typos and truncated words. Case,
# whitespace and digits are normalised first.
_SHINGLES_SQL = r"""
SELECT *, regexp_extract_all(
    regexp_replace(
        concat(' ', translate(lower(description), '123456789', '000000000'), ' '), r'[\s\h]+', ' '
    ),
    r'(?s)(?=(.{4}))'
) AS shingles
FROM __THIS__
"""


def _descriptions(labels: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each description's line count and majority label (null if tied or unlabelled)."""
    vote = when(col("is_remark"), 1).when(~col("is_remark"), -1)
    margin = sum_or_zero("vote")
    return (
        lines.select("description", lit(1).alias("line"))
        .unionByName(
            labels.select("description", vote.alias("vote")), allowMissingColumns=True
        )
        .dropna(subset=["description"])
        .groupBy("description")
        .agg(
            count("line").alias("line_count"),
            when(margin != 0, margin > 0).alias("verdict"),
        )
    )


def classify_remarks(
    labels: DataFrame, lines: DataFrame, folder: str
) -> TrainingResult:
    """Fit a logistic regression on the text and score all descriptions in ``lines`` and ``labels``.

    A hash-based split holds out 20% of the labelled texts to compare against the keyword baseline.
    """
    texts = materialize(_descriptions(labels, lines))
    is_labelled = isnotnull("verdict")
    text_hash = F.hash("description")
    threshold = (
        texts.filter(is_labelled)
        .agg(percentile_approx(text_hash, HOLDOUT_FRACTION))
        .first()[0]
    )
    texts = texts.withColumn("held_out", is_labelled & (text_hash <= lit(threshold)))

    train_df = texts.filter(is_labelled & ~col("held_out"))
    stages = [
        SQLTransformer(statement=_SHINGLES_SQL),
        HashingTF(
            inputCol="shingles",
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            weightCol="weight", regParam=0.05, tol=TOLERANCE, maxIter=UNLIMITED
        ),
    ]
    model = fit_and_save(
        stages,
        with_prior_examples(
            train_df.withColumn("label", col("verdict").cast("double")),
            {"description": ""},
        ),
        folder,
    )
    probability = vector_to_array("probability")[1]
    scores = store(
        model.transform(texts).select(
            "description",
            "line_count",
            col("verdict").alias("label"),
            "held_out",
            probability.alias("remark_probability"),
            (probability >= 0.5).alias("is_remark"),
        ),
        f"{folder}/scores",
    )
    predictions = {
        "accuracy": col("is_remark"),
        "accuracy_of_keywords": is_problematic(col("description")),
    }
    accuracies = [
        avg((pred == col("label")).cast("int")).alias(name)
        for name, pred in predictions.items()
    ]
    report = scores.filter("held_out").agg(*accuracies).first().asDict()
    report["iterations"] = model.stages[-1].summary.totalIterations
    return save_report(scores, report, folder)
