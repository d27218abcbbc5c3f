"""Risk prediction, forecasting and segmentation models trained on school records."""

from chalkline.models.forecasts import forecast_collections, project_enrolment
from chalkline.models.risks import (
    predict_chronic_absence,
    predict_non_return,
    predict_unpaid_dues,
)
from chalkline.models.segments import segment_payers

__all__ = [
    "forecast_collections",
    "predict_chronic_absence",
    "predict_non_return",
    "predict_unpaid_dues",
    "project_enrolment",
    "segment_payers",
]
