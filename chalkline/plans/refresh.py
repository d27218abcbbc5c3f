"""Full warehouse refresh: back up the existing tables, then reload every table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from chalkline.loads.attendance import ATTENDANCE, load_attendance
from chalkline.loads.fees import FEE_LEDGER, load_fee_ledger
from chalkline.loads.gateway import GATEWAY_TRANSACTIONS, load_gateway_transactions
from chalkline.loads.portal import (
    CONCESSIONS,
    FEE_COLLECTION,
    PORTAL_PAYMENTS,
    load_concessions,
    load_fee_collection,
    load_portal_payments,
)
from chalkline.loads.receipts import SECTIONED_RECEIPTS, load_sectioned_receipts
from chalkline.loads.students import (
    ENROLMENTS,
    STUDENT_MASTER,
    load_enrolments,
    load_student_master,
)
from chalkline.operators.stacking import count_table_rows
from chalkline.session import ConcurrentActions
from chalkline.sinks.warehouse import Warehouse, format_run_timestamp

# Loads that depend only on the landed inputs and have no downstream dependents.
INDEPENDENT_LOADS = (
    (GATEWAY_TRANSACTIONS, load_gateway_transactions),
    (SECTIONED_RECEIPTS, load_sectioned_receipts),
    (ENROLMENTS, load_enrolments),
    (FEE_COLLECTION, load_fee_collection),
    (CONCESSIONS, load_concessions),
    (PORTAL_PAYMENTS, load_portal_payments),
    (STUDENT_MASTER, load_student_master),
)
TABLES = (FEE_LEDGER, ATTENDANCE, *(spec for spec, _ in INDEPENDENT_LOADS))


def back_up(warehouse: Warehouse, run_time: datetime) -> None:
    """Take a timestamped snapshot of each existing table in ``TABLES``."""
    with ConcurrentActions(warehouse.spark) as actions:
        for spec in TABLES:
            if warehouse.table(spec).exists():
                actions.start(warehouse.take_snapshot, spec, run_time)


def refresh_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime | None = None,
) -> DataFrame:
    """Back up the warehouse, reload its nine tables, and return the stored row count of each.

    ``run_time`` identifies the run and its backup, and defaults to the current time. Each completed step writes
    a marker file, so rerunning with the same run time skips completed steps. Raises if a load fails.
    """
    warehouse = Warehouse(spark, output_dir)
    run_time = run_time or datetime.now(UTC)
    marker_dir = warehouse.root / f"runs/{format_run_timestamp(run_time)}"
    load_args = (spark, input_dir, str(warehouse.root))
    executed_steps: set[str] = set()

    def run_step_once(
        step: str, action: Callable[..., Any], *args: Any, **kwargs: Any
    ) -> None:
        if not (marker_dir / step).exists():
            action(*args, **kwargs)
            (marker_dir / step).write_text("")
            executed_steps.add(step)

    warehouse.report("refresh", run_time=run_time.isoformat(), finished=False)
    run_step_once("backup", back_up, warehouse, run_time)
    run_step_once(FEE_LEDGER.name, load_fee_ledger, *load_args)
    with ConcurrentActions(spark) as actions:
        actions.start(
            run_step_once,
            ATTENDANCE.name,
            load_attendance,
            *load_args,
            ledger=warehouse.table(FEE_LEDGER).read(),
        )
        for spec, load in INDEPENDENT_LOADS:
            actions.start(run_step_once, spec.name, load, *load_args)
    warehouse.report("refresh", run_time=run_time.isoformat(), finished=True)

    # Each load already counts its stored rows. Recount tables loaded before a restart, as they may have changed.
    known_counts = {
        spec.name: warehouse.reported(spec.name)["row_count"]
        for spec in TABLES
        if spec.name in executed_steps
    }
    return count_table_rows(
        {spec.name: warehouse.table(spec).read() for spec in TABLES}, known_counts
    )
