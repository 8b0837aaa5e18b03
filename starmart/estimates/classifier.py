"""Train, persist and apply a logistic regression model for binary classification."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import create_literal_df
from starmart.session import materialize
from starmart.sources.store import Table

# Feature hashing bounds the model size and needs no vocabulary, so unseen categories can be scored.
_HASH_BUCKETS = 2**13
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-4

# Round scores for reproducibility: floating-point sums across partitions vary slightly between runs.
_PROBABILITY_PLACES = 6

_MODEL_CARD_SCHEMA = "predictors array<string>, training_rows bigint, base_rate double, model_path string"


@dataclass(frozen=True)
class Classifier:
    """A fitted model. If training data lacked either class, ``regression`` is None and it predicts ``base_rate``."""

    predictors: Sequence[str]
    training_rows: int
    base_rate: float
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls, training_df: DataFrame, predictors: Sequence[str], label_col: str
    ) -> Classifier:
        """Fit to the boolean ``label_col``, with one coefficient per numeric predictor or categorical value.

        Identical examples are first aggregated into one weighted row. With low-cardinality
        predictors, each solver iteration then scans a small table regardless of the input size.
        """
        weighted_df = materialize(
            training_df.groupBy(
                *predictors, F.col(label_col).cast("double").alias("label")
            ).agg(F.count("*").alias("weight"))
        )
        row_count, base_rate = weighted_df.selectExpr(
            "sum(weight)", "sum(weight * label) / sum(weight)"
        ).first()
        if not row_count or base_rate in (0, 1):
            return cls(
                predictors, row_count or 0, base_rate if row_count else 0.5, None
            )
        # The L2 penalty has the weight of one example, so it regularises rare values but barely affects common ones.
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1 / row_count,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        return cls(
            predictors,
            row_count,
            base_rate,
            estimator.fit(_hash_features(weighted_df, predictors)),
        )

    @classmethod
    def load(cls, table: Table) -> Classifier:
        model_card = table.read().first()
        regression = (
            LogisticRegressionModel.load(f"{table.path}/{model_card.model_path}")
            if model_card.model_path
            else None
        )
        return cls(
            model_card.predictors,
            model_card.training_rows,
            model_card.base_rate,
            regression,
        )

    def save(self, table: Table) -> None:
        """Save the model under the table's path, then publish it by replacing the table's single-row model card."""
        model_card = {
            "predictors": self.predictors,
            "training_rows": self.training_rows,
            "base_rate": self.base_rate,
        }
        if self.regression is not None:
            model_card["model_path"] = f"models/{uuid.uuid4().hex}"
            self.regression.save(f"{table.path}/{model_card['model_path']}")
        table.replace(create_literal_df(table.spark, [model_card], _MODEL_CARD_SCHEMA))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column. Null predictors do not contribute to the log-odds."""
        if self.regression is None:
            return df.withColumn("probability", F.lit(float(self.base_rate)))
        scored_df = self.regression.transform(_hash_features(df, self.predictors))
        probability = F.round(vector_to_array("probability")[1], _PROBABILITY_PLACES)
        return scored_df.select(*df.columns, probability.alias("probability"))


def _hash_features(df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    return FeatureHasher(
        inputCols=list(predictors), outputCol="features", numFeatures=_HASH_BUCKETS
    ).transform(df)
