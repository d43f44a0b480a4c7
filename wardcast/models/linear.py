"""A linear forecaster for many short series, fitted in one pass over the training rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from wardcast.models.forecaster import model_inputs


def fit_linear(train: DataFrame, features: Sequence[str], label: str, weight: str) -> PipelineModel:
    """Weighted least squares without a constant, so forecasts scale with a series' own level.

    The result is scored like the boosted trees, with ``forecaster.score``."""
    if train.isEmpty():
        raise ValueError("no complete training rows: the history is too short for the lag features")
    assembler = VectorAssembler(inputCols=[f"_x_{c}" for c in features], outputCol="_features")
    regression = LinearRegression(
        featuresCol="_features", labelCol=label, weightCol=weight, predictionCol="prediction", fitIntercept=False, regParam=1e-4, solver="normal"
    )
    return Pipeline(stages=[assembler, regression]).fit(model_inputs(train, features))
