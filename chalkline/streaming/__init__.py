"""Structured Streaming jobs that incrementally update tables as input files land.

Each run processes all new data and then stops. Late rows are never dropped, and results are independent of
micro-batch boundaries and ordering.
"""

from chalkline.streaming.attendance import (
    stream_absence_alerts,
    stream_daily_attendance,
)
from chalkline.streaming.online_payments import (
    stream_gateway_transactions,
    stream_payment_matching,
    stream_payment_sessions,
)
from chalkline.streaming.receipts import stream_daily_collections, stream_receipt_pages

__all__ = [
    "stream_absence_alerts",
    "stream_daily_attendance",
    "stream_daily_collections",
    "stream_gateway_transactions",
    "stream_payment_matching",
    "stream_payment_sessions",
    "stream_receipt_pages",
]
