"""Persistable ``pyspark.ml`` pipeline stages for cleaning and feature engineering."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tillroll.functions.text import REMARK_KEYWORDS
from tillroll.operators.cleaning import CleaningRun
from tillroll.operators.features import add_sales_features
from tillroll.operators.lazy_cleaning import clean_lines_lazily


class CleaningStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Transformer that casts, imputes, repairs and flags lines.

    It stores only parameters; imputed values come from the input DataFrame. By default, lookups
    are computed eagerly in ``transform``. With ``lazy``, no data is read until an action runs on
    the result. ``lazy`` cannot be combined with ``strict``.
    """

    keywords = Param(
        Params._dummy(),
        "keywords",
        "text that marks a staff remark",
        TypeConverters.toListString,
    )
    strict = Param(
        Params._dummy(), "strict", "never multiply lines", TypeConverters.toBoolean
    )
    lazy = Param(
        Params._dummy(), "lazy", "only declare the work", TypeConverters.toBoolean
    )

    def __init__(
        self,
        keywords: Sequence[str] = REMARK_KEYWORDS,
        strict: bool = False,
        lazy: bool = False,
    ):
        super().__init__()
        self._set(keywords=list(keywords), strict=strict, lazy=lazy)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keywords = self.getOrDefault(self.keywords)
        strict = self.getOrDefault(self.strict)
        if not self.getOrDefault(self.lazy):
            return CleaningRun(dataset, keywords, strict).lines()
        if strict:
            raise ValueError("a lazy cleaning cannot be strict")
        return clean_lines_lazily(dataset, keywords)


class FeatureStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Transformer that adds the amount and calendar columns to cleaned lines."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_sales_features(dataset)


def preparation_stages(
    keywords: Sequence[str] = REMARK_KEYWORDS, strict: bool = False, lazy: bool = False
) -> Pipeline:
    """Build a pipeline that runs cleaning followed by feature engineering."""
    return Pipeline(stages=[CleaningStage(keywords, strict, lazy), FeatureStage()])
