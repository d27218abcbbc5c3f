"""Cluster students by payment behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.records import Records
from chalkline.records.keys import STUDENT_YEAR
from chalkline.session import ConcurrentActions
from chalkline.sinks.warehouse import Warehouse
from chalkline.storage import checkpoint

PAYMENT_FEATURES = ["n_receipts", "first_offset", "last_offset"]


def build_payment_features(records: Records) -> DataFrame:
    """Compute the receipt count and the days from year start to the first and last receipt, per student and year."""
    days_since_start = F.datediff("paid_on", "start_date")
    return (
        records.years.with_details(
            records.receipts.filter(F.isnotnull("adm_no")), "start_date"
        )
        .groupBy(*STUDENT_YEAR)
        .agg(
            F.count("*").alias("n_receipts"),
            F.min(days_since_start).alias("first_offset"),
            F.max(days_since_start).alias("last_offset"),
        )
    )


def _standardise_features(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add a ``features`` vector of the columns scaled to zero mean and unit variance. Constant columns become 0."""
    stats = df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in columns)
    ).first()
    scaled_cols = (
        (F.col(name) - (mean or 0.0)) / (stddev or 1.0)
        for name, (mean, stddev) in zip(columns, stats)
    )
    return df.withColumn("features", array_to_vector(F.array(*scaled_cols)))


def assign_segments(
    df: DataFrame, columns: list[str], num_segments: int, num_runs: int = 4
) -> DataFrame:
    """Add ``segment`` using k-means on the standardised columns, keeping the best of ``num_runs`` seeded runs.

    Training uses the distinct points weighted by row count, because many rows share the same feature values.
    """
    scaled_df = _standardise_features(df, columns)
    weighted_points = checkpoint(
        scaled_df.groupBy(*columns, "features").count().sortWithinPartitions(*columns)
    )
    if weighted_points.isEmpty():
        return df.withColumn("segment", F.lit(0))

    def fit_kmeans(seed: int) -> KMeansModel:
        params = {
            "k": num_segments,
            "initSteps": num_segments,
            "maxIter": 100,
            "tol": 1e-3,
            "seed": seed,
        }
        # The block solver fails when there are fewer distinct points than segments.
        return KMeans(
            **params, solver="row", weightCol="count", predictionCol="segment"
        ).fit(weighted_points)

    with ConcurrentActions(df.sparkSession) as executor:
        futures = [executor.start(fit_kmeans, seed) for seed in range(num_runs)]
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(scaled_df).drop("features")


def segment_payers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    segments: int = 4,
) -> DataFrame:
    """Cluster students by payment behaviour (e.g. upfront, late or in instalments) and export segment profiles."""
    segmented_df = assign_segments(
        checkpoint(build_payment_features(Records(spark, input_dir))),
        PAYMENT_FEATURES,
        segments,
    )
    feature_means = (F.avg(name).alias(f"mean_{name}") for name in PAYMENT_FEATURES)
    profiles = segmented_df.groupBy("segment").agg(
        F.count("*").alias("size"), *feature_means
    )
    Warehouse(spark, output_dir).export("payer_segments").write(profiles)
    return segmented_df
