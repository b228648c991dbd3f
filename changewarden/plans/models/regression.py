"""A generalized linear model with an offset for each repository or developer.

Group cardinality is too high for one coefficient each, and most groups have only a few runs. MLlib
therefore fits the shared features, and each group then gets one penalized Newton step on its
residuals. This takes only an aggregation, and it shrinks the offsets of small groups toward zero.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewarden.functions.values import coalesce_zero
from changewarden.operators.joins import lookup_join
from changewarden.operators.rows import cached
from changewarden.storage.folders import Location
from changewarden.storage.tables import Table

_RIDGE = 0.001
_PRIOR_WEIGHT = 0.01


@dataclass(frozen=True)
class GroupedRegression:
    """A GLM estimator for examples with a ``label``, a ``features`` array and group columns."""

    family: str
    feature_count: int
    # Labels of low-weight pseudo-observations with all-zero features, which keep the fit
    # well-defined when training examples are few or lack variation.
    prior_labels: tuple[float, float]
    # Penalty per group column: the total curvature at which an offset is shrunk by half.
    shrinkage: dict[str, float]

    def train(self, examples: DataFrame, model_folder: Location) -> None:
        """Fit the model and save it to ``model_folder``, which must not already exist."""
        priors = examples.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(list(self.prior_labels))).alias("label"),
            F.array_repeat(F.lit(0.0), self.feature_count).alias("features"),
            F.lit(_PRIOR_WEIGHT).alias("weight"),
        )
        weighted = examples.select(
            "label", "features", F.lit(1.0).alias("weight")
        ).union(priors)
        estimator = GeneralizedLinearRegression(
            family=self.family,
            regParam=_RIDGE,
            weightCol="weight",
            linkPredictionCol="linear",
        )
        with cached(_with_vectors(weighted)) as training_df:
            shared_model = estimator.fit(training_df)
        shared_model.save((model_folder / "shared").path)

        scored = shared_model.transform(_with_vectors(examples))
        for group_col, shrinkage in self.shrinkage.items():
            expected = self._expected()
            curvature = (
                expected * (1 - expected) if self.family == "binomial" else F.lit(1.0)
            )
            newton_step = F.sum(F.col("label") - expected) / (
                F.sum(curvature) + shrinkage
            )
            offsets = (
                scored.dropna(subset=group_col)
                .groupBy(group_col)
                .agg(newton_step.alias("offset"))
            )
            scored = _apply_group_offsets(
                scored,
                Table(model_folder / group_col).replace(offsets).read(),
                group_col,
            )

    def predict(self, examples: DataFrame, model_folder: Location) -> DataFrame:
        """Add a ``prediction`` column using the model saved in ``model_folder``."""
        shared_model = GeneralizedLinearRegressionModel.load(
            (model_folder / "shared").path
        )
        scored = shared_model.transform(_with_vectors(examples))
        for group_col in self.shrinkage:
            scored = _apply_group_offsets(
                scored, Table(model_folder / group_col).read(), group_col
            )
        return scored.withColumn("prediction", self._expected())

    def _expected(self) -> Column:
        linear_predictor = F.col("linear")
        return (
            1 / (1 + F.exp(-linear_predictor))
            if self.family == "binomial"
            else linear_predictor
        )


def _with_vectors(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.col("features")))


def _apply_group_offsets(
    scored: DataFrame, offsets: DataFrame, group_col: str
) -> DataFrame:
    adjusted_predictor = F.col("linear") + coalesce_zero("offset")
    return (
        lookup_join(scored, offsets, group_col)
        .withColumn("linear", adjusted_predictor)
        .drop("offset")
    )
