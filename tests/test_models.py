"""Tests for model accuracy on held-out data and model behaviour on degenerate inputs."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from chalkline import models
from tests.support import (
    make_year_row,
    make_receipt,
    read_run_report,
    collect_rows,
    collect_values,
)


def auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positives = labels.sum()
    ranks = scores.astype(float).rank()
    return (ranks[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~labels).sum()
    )


def assert_model_quality(
    risk_scores: pd.Series, labels: pd.Series, baseline_scores: pd.Series, report: dict
) -> None:
    assert risk_scores.between(0, 1).all()
    assert auc(risk_scores, labels) >= auc(baseline_scores, labels) - 0.03
    assert report["roc_auc"] == pytest.approx(auc(risk_scores, labels), abs=0.005)


@pytest.mark.parametrize(
    ("students", "amounts", "weight", "forecast"),
    [
        ((1, 1, 3), (1000, 1000), 1, 3000),
        ((1, 4, 16), (1000, 2000), 0.5, 4000),
        ((1, 2, 9), (1000, 1000), 0, 1000),
    ],
)
def test_forecast_growth_weight_is_fitted_on_previous_year(
    spark, landed, out, students, amounts, weight, forecast
):
    roster = [
        make_year_row(year, adm_no=str(n))
        for year, count in enumerate(students, start=1)
        for n in range(count)
    ]
    payment_dates = ("17-7-2024", "16-6-2025")
    receipts = [
        make_receipt(
            "1",
            paid_on=payment_dates[n],
            amount=str(amounts[n]),
            **make_year_row(n + 1),
        )
        for n in range(2)
    ]
    forecast_df = models.forecast_collections(
        spark, landed(roster_rows=roster, receipt_rows=receipts), out, periods=1
    )
    assert collect_rows(forecast_df) == [(1, 0, forecast, 0)]
    assert read_run_report(out, "collections_forecast")["growth_weight"] == weight


def test_target_year_does_not_leak_into_predictions(spark, medium, landed):
    table_names = ("roster_rows", "fee_sheet_rows", "receipt_rows", "academic_years")
    tables = {
        name: pq.read_table(f"{medium}/{name}.parquet").to_pylist()
        for name in table_names
    }

    def land_without_target_year(*tables_to_filter: str) -> str:
        return landed(
            **tables
            | {
                n: [row for row in tables[n] if row["academic_year"] != "2026-27"]
                for n in tables_to_filter
            }
        )

    for model, tables_to_filter, n_columns in [
        (models.predict_non_return, table_names[:3], 3),
        (models.forecast_collections, table_names[2:3], 3),
    ]:
        full_predictions, holdout_predictions = (
            collect_rows(model(spark, landing_dir))
            for landing_dir in (medium, land_without_target_year(*tables_to_filter))
        )
        assert [row[:n_columns] for row in full_predictions] == [
            row[:n_columns] for row in holdout_predictions
        ]


@pytest.mark.parametrize("folder", ["small", "medium", "large"])
def test_segments_are_compact_and_converged(spark, request, out, folder):
    rows = np.array(
        [
            row[3:]
            for row in models.segment_payers(
                spark, request.getfixturevalue(folder), out
            ).collect()
        ]
    )
    scaled_features = (rows[:, :3] - rows[:, :3].mean(axis=0)) / rows[:, :3].std(axis=0)
    segments = rows[:, 3]
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(scaled_features)), segments].sum()
        <= 0.4 * (scaled_features**2).sum()
    )


@pytest.mark.parametrize("habits", [1, 3, 4, 5])
def test_segment_count_is_capped_by_distinct_payment_patterns(spark, landed, habits):
    rows = [
        make_receipt(str(n), adm_no=str(n), paid_on=f"{min(n, habits) ** 2}-8-2024")
        for n in range(1, 40)
    ]
    segments = collect_values(
        models.segment_payers(spark, landed(receipt_rows=rows)), "segment"
    )
    assert set(segments) == set(range(min(habits, 4)))


def test_risk_equals_base_rate_for_single_class_training_data(spark, landed):
    years = {"1": "2024-25", "2": "2025-26"}
    roster = [
        {"adm_no": f"{n}{grade}", "academic_year": years[n], "grade_id": grade}
        for n in years
        for grade in "12"
    ]
    assert collect_rows(
        models.predict_non_return(spark, landed(roster_rows=roster))
    ) == [(1, "21", 1.0, True)]


@pytest.mark.parametrize("name", models.__all__)
def test_empty_input_returns_no_predictions(spark, empty, name):
    assert getattr(models, name)(spark, empty).collect() == []
