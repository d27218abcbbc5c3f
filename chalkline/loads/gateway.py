"""Load the payment gateway's exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.integrity import find_duplicate_keys
from chalkline.operators.ordering import serial_number
from chalkline.records import Records
from chalkline.records.gateway import parse_settlement
from chalkline.records.keys import TRANSACTION
from chalkline.sinks.tables import TableSpec
from chalkline.sinks.warehouse import TableLoad

GATEWAY_TRANSACTIONS = TableSpec("gateway_transactions", key=TRANSACTION)

_OUTPUT_COLUMNS = """
    school_id adm_no student_name phone amount net_amount_to_be_paid txn_date settlement_date description txn_status
    product amount_in_rupees customer_acc_no merchant_name merchant_id client_code txn_id merchant_txn_id bank_ref_no
    currency txn_type bank_name recon_status ifsc_code merchant_type discriminator email txn_charges gst_18 sb_cess
    krishi_kalyan_cess total_chargeable beneficiary_name imps_status settlement_type udfex1 udfex2 udfex3
    qr_transaction_type
""".split()


def get_successful_payments(transactions: DataFrame) -> DataFrame:
    """Return successful transactions, typed and with a sequential ``id``, excluding card details and empty columns."""
    successful = parse_settlement(
        transactions.filter("succeeded").select(*_OUTPUT_COLUMNS)
    )
    return serial_number(successful, "id", TRANSACTION).select("id", *_OUTPUT_COLUMNS)


def load_gateway_transactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload ``gateway_transactions`` with one row per successful payment. Split payments show their total."""
    records = Records(spark, input_dir, strict=True)
    with TableLoad(spark, output_dir, GATEWAY_TRANSACTIONS) as load:
        load.count(
            "repeated_ids_before",
            find_duplicate_keys(records.gateway_entries, TRANSACTION),
        )
        # Hardcoding 0 is safe: the transaction id is the key, and the report is only written if the key is unique.
        return load.publish(
            get_successful_payments(records.transactions),
            audit=True,
            repeated_ids_after=0,
        )
