"""Recurring job, run after initial setup, that ingests new CSV exports into validated marts."""

from pyspark.sql import DataFrame

from tillroll.operators.cleaning import clean_lines
from tillroll.plans.exports import ExportLoader
from tillroll.plans.models import CLEANED, build_models, check_models, rescore
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.scratch import discarding_steps
from tillroll.sources.versioned import CommitLog
from tillroll.sources.warehouse import Warehouse


def ingest_delivery(records: DataFrame, warehouse: Warehouse, folder: str) -> bool:
    """Append a delivery's new files to the cleaned table and refresh downstream models.

    ``folder`` holds the raw table, the quarantine table and the file registry. Imputation uses
    only rows from the same delivery. Any load left pending by an interrupted run is appended
    first. Return False if there was nothing to process.
    """
    loader = ExportLoader(warehouse.spark, folder)
    refresh_log = CommitLog(warehouse.spark, f"{folder}/refreshed")
    _append_latest_load(loader, warehouse)
    loader.load(records)
    _append_latest_load(loader, warehouse)
    state = {"appended": warehouse.last_appended(CLEANED)}
    if refresh_log.read() == state:
        return False
    rescore(warehouse)
    build_models(warehouse)
    check_models(warehouse)
    refresh_log.add(state, after=refresh_log.version)
    return True


def _append_latest_load(loader: ExportLoader, warehouse: Warehouse) -> None:
    batch_label = loader.latest_load
    if batch_label in (None, warehouse.last_appended(CLEANED)):
        return
    raw = loader.raw.read([batch_label]).select(*LINE_COLUMNS)
    if not raw.isEmpty():
        with discarding_steps(warehouse.spark):
            warehouse.append(CLEANED, clean_lines(raw), batch_label)
