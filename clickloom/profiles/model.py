"""The trained classifier and its persistence."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col

from clickloom.sources.outputs import Edition, OutputDirectory

# Spark ML requires at least one feature, so an empty vocabulary uses this term. It cannot match a real domain.
PLACEHOLDER_DOMAIN = "?"


@dataclass(frozen=True)
class Hyperparameters:
    """Regression hyperparameters. The penalty applies to standardised features; ``elastic_net`` is the L1 ratio."""

    elastic_net: float = 0.0
    max_iter: int = 100
    reg_param: float = 0.0
    tolerance: float = 1e-6


@dataclass(frozen=True)
class ProfileModel:
    """A standard Spark ML pipeline holding the vocabulary, weights and label names.

    On a newly fitted model, ``losses`` holds the initial loss and the loss after each iteration.
    """

    pipeline: PipelineModel
    losses: tuple[float, ...] = ()

    @classmethod
    def assemble(
        cls,
        vectorizer: CountVectorizerModel,
        regression: LogisticRegressionModel,
        labels: list[str],
        losses: Sequence[float] = (),
    ) -> ProfileModel:
        """Build a model from fitted stages. ``labels`` lists the class names in index order."""
        label_decoder = IndexToString(
            inputCol=regression.getPredictionCol(),
            outputCol="predicted_label",
            labels=labels,
        )
        return cls(
            PipelineModel([vectorizer, regression, label_decoder]), tuple(losses)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> ProfileModel:
        """Load the latest model saved to ``model_path``."""
        return OutputDirectory(spark, model_path).load(cls.load_edition)

    @classmethod
    def load_edition(cls, edition: Edition) -> ProfileModel:
        """Load a specific saved version of the model."""
        return cls(PipelineModel.load(edition.path))

    def save(
        self,
        spark: SparkSession,
        model_path: str,
        reports: Mapping[str, DataFrame] | None = None,
    ) -> Edition:
        """Replace the saved model. The previous version stays active until the write completes.

        Each entry in ``reports`` is written alongside the model as Parquet, in a directory named after its key.
        """

        def write(path: str) -> None:
            self.pipeline.save(path)
            for name, report in (reports or {}).items():
                report.write.parquet(f"{path}/{name}")

        return OutputDirectory(spark, model_path).replace(write)

    @property
    def vectorizer(self) -> CountVectorizerModel:
        """The pipeline stage that converts ``domains`` to ``features``."""
        return self.pipeline.stages[0]

    @property
    def regression(self) -> LogisticRegressionModel:
        """The pipeline stage that holds the regression weights."""
        return self.pipeline.stages[1]

    @property
    def labels(self) -> list[str]:
        """The class names in descending order of frequency."""
        return self.pipeline.stages[2].getLabels()

    @property
    def vocabulary(self) -> list[str]:
        """The domains in feature index order."""
        return [
            term for term in self.vectorizer.vocabulary if term != PLACEHOLDER_DOMAIN
        ]

    @property
    def settings(self) -> Hyperparameters:
        """The hyperparameters used to fit the model."""
        model = self.regression
        return Hyperparameters(
            model.getElasticNetParam(),
            model.getMaxIter(),
            model.getRegParam(),
            model.getTol(),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_label`` and its ``probability`` to a batch or streaming DataFrame with ``domains``."""
        max_probability = array_max(
            vector_to_array(col(self.regression.getProbabilityCol()))
        )
        return self.pipeline.transform(df).select(
            *df.columns, "predicted_label", max_probability.alias("probability")
        )
