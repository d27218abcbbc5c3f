"""Parse and deduplicate the payment gateway's exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.dates import parse_time
from chalkline.functions.numbers import parse_number
from chalkline.operators.survivors import deduplicate_by_order
from chalkline.records.keys import EXPORT_ORDER, TRANSACTION

# The ``description`` of a successful payment, and the ``product`` of a split payment's total row.
SUCCESS = "TRANSACTION IS SUCCESSFUL"
SPLIT_TOTAL = "Multi"

# Maps the gateway's user-defined fields to column names that describe what the school stores in them.
_SCHOOL_FIELDS = {
    "udf1": "student_name",
    "udf2": "email",
    "udf3": "phone",
    "udfex4": "amount_in_rupees",
    "udfex5": "adm_no",
}
_SETTLEMENT_AMOUNTS = (
    "txn_charges",
    "gst_18",
    "sb_cess",
    "krishi_kalyan_cess",
    "total_chargeable",
    "net_amount_to_be_paid",
)


def gateway_entries(df: DataFrame) -> DataFrame:
    """Keep cleaned export rows that have a transaction id, parse ``amount`` and ``txn_date``, and add ``succeeded``."""
    parsed_columns = {
        "amount": parse_number("amount"),
        "txn_date": parse_time("txn_date"),
        "succeeded": F.col("description").eqNullSafe(SUCCESS),
    }
    return (
        df.filter(F.isnotnull("txn_id"))
        .withColumnsRenamed(_SCHOOL_FIELDS)
        .withColumns(parsed_columns)
    )


def parse_settlement(entries_df: DataFrame) -> DataFrame:
    """Parse the settlement amounts and time. This is a separate step because few jobs need them."""
    parsed_amounts = {name: parse_number(name) for name in _SETTLEMENT_AMOUNTS}
    return entries_df.withColumns(
        {**parsed_amounts, "settlement_date": parse_time("settlement_date")}
    )


def transaction_precedence(*extra_columns: Column | str) -> Column:
    """Build a sort key struct, with ``extra_columns`` appended, whose minimum identifies the row to keep.

    A payment split between accounts has a row for each leg and one for the total, all with the same transaction
    id, so the largest amount takes precedence. Ties are broken by earliest export order.
    """
    amount = F.col("amount")
    return F.struct(
        amount.isNull().alias("_no_amount"),
        (-amount).alias("_negated"),
        *EXPORT_ORDER,
        *extra_columns,
    )


def transactions(entries_df: DataFrame) -> DataFrame:
    """Deduplicate to one row per transaction, keeping the largest amount regardless of payment status."""
    return deduplicate_by_order(
        entries_df, TRANSACTION, [F.desc_nulls_last("amount"), *EXPORT_ORDER]
    )
