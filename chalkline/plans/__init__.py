"""Multi-step warehouse jobs: full refresh, merges, patches, backups and exports."""

from chalkline.plans.attendance_merge import merge_attendance_exports
from chalkline.plans.dashboard import dashboard_list, refresh_dashboard
from chalkline.plans.documents import (
    extract_html_tables,
    scan_csv_records,
    scan_workbook_cells,
)
from chalkline.plans.housekeeping import (
    compact_table,
    copy_to_database,
    list_unused_folders,
    query_warehouse,
    restore_table,
)
from chalkline.plans.intake import take_in_files
from chalkline.plans.ledger_upkeep import apply_fee_patches, publish_checked_ledger
from chalkline.plans.refresh import refresh_warehouse
from chalkline.plans.removals import cascade_removals
from chalkline.plans.rosters import export_audit_csv, plan_download_batches
from chalkline.plans.stored_records import store_records

__all__ = [
    "apply_fee_patches",
    "cascade_removals",
    "compact_table",
    "copy_to_database",
    "dashboard_list",
    "export_audit_csv",
    "extract_html_tables",
    "list_unused_folders",
    "merge_attendance_exports",
    "plan_download_batches",
    "publish_checked_ledger",
    "query_warehouse",
    "refresh_dashboard",
    "refresh_warehouse",
    "restore_table",
    "scan_csv_records",
    "scan_workbook_cells",
    "store_records",
    "take_in_files",
]
