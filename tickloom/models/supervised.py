"""Train, save and apply supervised models, using the last day as the holdout set."""

import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.sinks.partitions import overwrite_folder
from tickloom.workspace import materialize


@dataclass(frozen=True)
class Learner:
    """A model specification for predicting ``label`` from numeric ``features``. Examples also need a ``trade_date``.

    ``estimator`` creates a Spark estimator that reads ``features``, ``label`` and ``weight``. ``estimate`` extracts
    a scalar prediction from its output, and ``untrained`` provides the fallback when there is no training data.
    With ``discrete`` features, identical examples are aggregated into one weighted row before training.
    """

    features: Sequence[str]
    estimator: Callable[[], Estimator]
    estimate: Callable[[], Column]
    untrained: Callable[[], Column]
    discrete: bool = False

    def train(self, examples: DataFrame, model_path: str) -> PipelineModel:
        """Fit a model on all ``examples`` and save it, overwriting any existing model at ``model_path``."""
        if self.discrete:
            weighted = materialize(
                examples.groupBy(*self.features, "label").agg(
                    F.count("*").alias("weight")
                )
            )
        else:
            weighted = examples.withColumn("weight", F.lit(1.0))
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="features")
        model = Pipeline(stages=[assembler, self.estimator()]).fit(weighted)
        overwrite_folder(
            examples.sparkSession,
            model_path,
            model.save,
            prefixes=("metadata", "stages"),
        )
        return model

    def score(self, examples: DataFrame, model: PipelineModel | str) -> DataFrame:
        """Add an ``estimate`` column using a fitted model or the path to a saved one. Labels are not required."""
        model = PipelineModel.load(model) if isinstance(model, str) else model
        return model.transform(examples).select(
            *examples.columns, self.estimate().alias("estimate")
        )

    def hold_out_last_day(self, examples: DataFrame, model_path: str) -> DataFrame:
        """Train on the labelled examples before the last date, and score those on the last date."""
        date = F.col("trade_date")
        labelled = materialize(examples.filter(F.col("label").isNotNull()))
        first_date, last_date = labelled.agg(F.min(date), F.max(date)).first()
        if first_date == last_date:
            warnings.warn(
                "no earlier date to train on: estimates are stand-ins and no model is stored",
                stacklevel=2,
            )
            return labelled.withColumn("estimate", self.untrained())
        return self.score(
            labelled.filter(date == last_date),
            self.train(labelled.filter(date < last_date), model_path),
        )


def positive_probability() -> Column:
    """Return a classifier's predicted probability for the positive class."""
    return vector_to_array(F.col("probability"))[1]


def even_odds() -> Column:
    return F.lit(0.5)
