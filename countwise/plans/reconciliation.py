"""Reconciliation jobs: every run of the reconciliation tables in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countwise.operators import reconcile as rc
from countwise.plans.context import daily_context
from countwise.session import apply_session_conf
from countwise.sources.tables import ReconInputs


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_session_conf(spark)
    inputs = ReconInputs.load(spark, data_dir)
    return rc.recon_line_values(inputs.files, inputs.lines)


def recon_line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reconciliation line's run, side, SKU key, quantity, amount and price."""
    return _values(spark, data_dir).select("file_id", "row_no", "run_id", "role", "sku",
                                           "qty", "amount", "implied_price")


def base_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net quantity and highest implied price per run, SKU and base description."""
    return rc.base_position(_values(spark, data_dir))


def other_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net quantity, highest price and first description per run and SKU of the others."""
    return rc.other_position(_values(spark, data_dir))


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base warehouse netted against the others, per run and SKU."""
    return rc.order_detail(rc.reconcile(_values(spark, data_dir)))


def reconcile_sku_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation with the base side grouped per SKU only."""
    return rc.order_detail(rc.reconcile(_values(spark, data_dir), base_grain="sku"))


def reconciliation_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost and found quantity and value per run for base, other and net."""
    return rc.reconciliation_stages(_values(spark, data_dir))


def reconcile_with_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detail row labelled still lost, still found or resolved."""
    return rc.reconcile_with_side(rc.reconcile(_values(spark, data_dir)))


def recon_double_counted_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base SKUs whose other-side quantity is netted more than once."""
    return rc.double_counted_skus(_values(spark, data_dir))


def recon_unmatched_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, SKUs present on only one side."""
    return rc.unmatched_skus(_values(spark, data_dir))


def recon_run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per run: files, detail rows, open rows and residual value."""
    apply_session_conf(spark)
    inputs = ReconInputs.load(spark, data_dir)
    detail = rc.reconcile(rc.recon_line_values(inputs.files, inputs.lines))
    return rc.run_overview(inputs.files, detail)


def reconcile_vs_latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's open SKUs next to their quantity in the base warehouse's latest
    daily count."""
    recon = ReconInputs.load(spark, data_dir)
    ledger = daily_context(spark, data_dir, with_calendar=False).ledger
    return rc.beside_latest_counts(rc.reconcile(rc.recon_line_values(recon.files, recon.lines)), recon.files, ledger)
