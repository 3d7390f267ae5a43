"""Process syslog records and replay failed ones with an improved parsing rule."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.syslog import prioritized_syslog_rule, syslog_rule
from logloom.operators.frames import (
    repartition_by_size,
    summarize,
    union_all,
    with_columns,
)
from logloom.operators.processing import FAILED, OK, Rule, process_records
from logloom.plans.logs import Logs
from logloom.storage.folders import materialize
from logloom.storage.quarantine import REJECT_COLUMN, told_apart
from logloom.storage.tables import EVENT_DATE, Layout, Load, Warehouse

log = logging.getLogger(__name__)

PROCESSED_TABLE = "syslog.processed"
FAILED_TABLE = "syslog.failed"

_IS_PROCESSED = f"result = '{OK}'"
_ARRIVAL_LAYOUT = Layout("arrived_at")


@dataclass(frozen=True)
class ProcessingCounts:
    """Counts of processed and failed records in a load."""

    processed: int
    failed: int


def process_and_store(
    warehouse: Warehouse, records: DataFrame, load: Load, rule: Rule = syslog_rule
) -> ProcessingCounts | None:
    """Process records in one pass and append them to the processed and failed tables, partitioned by arrival date.

    Logs and returns the record counts. If the load was already stored, does nothing and returns None.
    """
    table = warehouse.table(PROCESSED_TABLE)
    if table.has(load):
        return None
    reject_expr = f"struct({', '.join(records.columns)}, result)"
    repartitioned_df = repartition_by_size(records, "data", "record_id")
    results = with_columns(
        process_records(repartitioned_df, rule),
        **{REJECT_COLUMN: f"if({_IS_PROCESSED}, NULL, {reject_expr})"},
    )
    with told_apart(results) as parsed:
        store_failed = partial(
            warehouse.table(FAILED_TABLE).append, parsed.rejected, load, _ARRIVAL_LAYOUT
        )
        table.append(parsed.accepted, load, _ARRIVAL_LAYOUT, beside=store_failed)
    counts = ProcessingCounts(parsed.n_accepted, parsed.n_rejected)
    log.info(
        "%s: %d records processed, %d failed", load, counts.processed, counts.failed
    )
    return counts


def read_all_results(warehouse: Warehouse) -> DataFrame:
    """Return the union of the processed and failed tables."""
    results = union_all(
        warehouse.table(name).read() for name in (PROCESSED_TABLE, FAILED_TABLE)
    )
    return results.drop("arrived_at", EVENT_DATE)


def replay_failed(
    warehouse: Warehouse, rule: Rule = prioritized_syslog_rule
) -> DataFrame:
    """Reprocess failed records with ``rule``, move successes to the processed table, and return every result.

    Recovered records are appended, skipping any already present, before they are removed from the failed
    table, so an interrupted replay is always safe to rerun.
    """
    processed_table = warehouse.table(PROCESSED_TABLE)
    failed_table = warehouse.table(FAILED_TABLE)
    folders = failed_table.load_folders()
    failed_df = failed_table.read(folders).drop(EVENT_DATE)
    reprocessed_df = materialize(process_records(failed_df.drop("result"), rule))
    results = reprocessed_df.distinct()

    existing_ids = (
        processed_table.read(failed_table.partitions())
        .selectExpr("record_id")
        .distinct()
    )
    processed_table.append(
        results.filter(_IS_PROCESSED).join(existing_ids, "record_id", "left_anti"),
        layout=_ARRIVAL_LAYOUT,
    )
    failed_table.replace(
        folders,
        reprocessed_df.filter(f"NOT {_IS_PROCESSED}").selectExpr(*failed_df.columns),
    )
    return results


def process_syslog_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: Rule = syslog_rule,
) -> DataFrame:
    """Parse base64 syslog records into JSON records; a malformed record does not fail the batch."""
    warehouse = Warehouse(spark, output_dir)
    for logs in Logs(spark, data_dir).arrivals(
        warehouse, "syslog_records", PROCESSED_TABLE
    ):
        process_and_store(warehouse, logs.table("syslog_records"), logs.load, rule)
    return read_all_results(warehouse)


def replay_failed_syslog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover syslog records that failed only because of a leading priority tag."""
    warehouse = Warehouse(spark, output_dir)
    for logs in Logs(spark, data_dir).arrivals(
        warehouse, "syslog_records", PROCESSED_TABLE
    ):
        process_and_store(warehouse, logs.table("syslog_records"), logs.load)
    return replay_failed(warehouse).drop("batch_id", "arrived_at", "data")


def syslog_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed and failed records per processor invocation."""
    results = process_records(
        Logs(spark, data_dir).table("syslog_records"), syslog_rule
    )
    return summarize(
        results,
        ["batch_id"],
        succeeded=f"count_if({_IS_PROCESSED})",
        failed=f"count_if(result = '{FAILED}')",
    )
