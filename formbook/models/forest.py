"""A random forest for measuring what nonlinearities and interactions add over a linear model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import SparkSession

from formbook.errors import TrainingError
from formbook.models.examples import Examples
from formbook.operators.slicing import repartition_by_row_count
from formbook.operators.splits import SEED
from formbook.schema import LABEL
from formbook.sources import files


def fit_forest(
    examples: Examples, num_trees: int = 16, max_depth: int = 6, seed: int = SEED
) -> PipelineModel:
    """Fit a random forest pipeline on the training rows, with ``mu`` as its prediction column."""
    row_count = examples.train.count()
    if not row_count:
        raise TrainingError(f"No training rows are left for {examples.market.name}")
    assembler = VectorAssembler(
        inputCols=list(examples.market.features), outputCol="features"
    )
    forest = RandomForestRegressor(
        labelCol=LABEL,
        predictionCol="mu",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=64,
        minInstancesPerNode=10,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    # Repartition by row count because MLlib caches each partition at many times its stored size.
    return Pipeline(stages=[assembler, forest]).fit(
        repartition_by_row_count(examples.train, row_count)
    )


def save_forest(
    spark: SparkSession, model: PipelineModel, folder: str, rmse: float
) -> None:
    """Save the pipeline, then write its features and test RMSE as a completion marker."""
    model.write().overwrite().save(folder)
    summary = {"features": model.stages[0].getInputCols(), "rmse": rmse}
    files.write_json(spark, f"{folder}/summary.json", summary)
