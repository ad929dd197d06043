"""Application entry point: update the order table and build the reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from orderlake.plans.load import LoadReport, load_new_files
from orderlake.plans.options import DEFAULTS, LoadOptions
from orderlake.reports.bundle import report_bundle
from orderlake.sources.landing import Landing
from orderlake.sources.warehouse import Warehouse


class StartupResult(NamedTuple):
    """The load result and the five reports built from the updated table."""

    load: LoadReport
    reports: DataFrame


def start_up(
    landing: Landing, warehouse: Warehouse, options: LoadOptions = DEFAULTS
) -> StartupResult:
    """Create the table and ledger if missing, load the pending files, and build the reports.

    Failed files do not block the reports, so check ``load.succeeded``.
    """
    warehouse.create()
    load_report = load_new_files(landing, warehouse, options)
    return StartupResult(load_report, report_bundle(warehouse.orders.read()))
