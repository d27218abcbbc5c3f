"""A logistic regression risk model that is persisted as JSON and scored from the saved coefficients."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.storage import SharedPath

_AUC_BINS = 10_000


@dataclass(frozen=True)
class RiskModel:
    """Coefficients for numeric feature columns. Without an ``intercept``, every row scores ``training_share``."""

    training_share: float
    intercept: float | None
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, training_df: DataFrame, features: Sequence[str], label_col: str
    ) -> RiskModel:
        """Fit a model to the boolean ``label_col``. Falls back to the positive rate unless both classes are present."""
        labelled_df = training_df.withColumn("label", F.col(label_col).cast("double"))
        positive_rate = labelled_df.agg(F.avg("label")).first()[0] or 0.0
        if positive_rate in (0, 1):
            return cls(positive_rate, None, {})
        assembled_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(labelled_df)
        # Light regularisation keeps the weights finite when a feature perfectly separates the classes.
        model = LogisticRegression(regParam=0.001, tol=1e-5, maxIter=60).fit(
            assembled_df
        )
        return cls(
            positive_rate,
            model.intercept,
            dict(zip(features, model.coefficients.toArray().tolist())),
        )

    def save(self, path: SharedPath) -> None:
        """Write the model as JSON so that office staff can also read it."""
        path.write_text(json.dumps(vars(self), indent=2))

    @classmethod
    def load(cls, path: SharedPath) -> RiskModel:
        """Load a saved model."""
        return cls(**json.loads(path.read_text()))

    def risk(self) -> Column:
        """Return the predicted probability as a column expression, rounded so that summation order does not affect it."""
        if self.intercept is None:
            return F.lit(self.training_share)
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return F.round(1 / (1 + F.exp(-log_odds)), 6)


def train_risk_model(
    training_df: DataFrame, features: Sequence[str], label_col: str, path: SharedPath
) -> RiskModel:
    """Fit a model, save it to ``path``, and return the reloaded model."""
    RiskModel.fit(training_df, features, label_col).save(path)
    return RiskModel.load(path)


def roc_auc(scored_df: DataFrame, label_col: str) -> float | None:
    """Compute the ROC AUC of ``risk`` from a 10,000-bin histogram. Returns ``None`` unless both classes are present."""
    risk_bin = F.floor(F.col("risk") * _AUC_BINS)
    histogram = (
        scored_df.groupBy(risk_bin)
        .agg(F.count_if(label_col), F.count_if(~F.col(label_col)))
        .collect()
    )
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(histogram):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
