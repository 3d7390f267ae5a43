"""Watches landing tables for new Parquet files, isolating unreadable files so they do not block the rest."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.sql import literal
from logloom.operators.frames import union_all
from logloom.plans.logs import Logs
from logloom.session import JOB_FAILURES
from logloom.sources.files import FILES_PER_BATCH, LogFolder
from logloom.sources.records import FILE_PATH
from logloom.storage.folders import materialize_with_count
from logloom.storage.quarantine import quarantine_files
from logloom.storage.tables import Load, Warehouse
from logloom.storage.taken import IngestedFileRegistry
from logloom.streaming.sink import start_foreach_batch

log = logging.getLogger(__name__)


def watch_landing_tables(
    logs: Logs,
    sources: Sequence[str],
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Logs, Load], None],
    interval: str | None = None,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the query ``name``, which passes each file in the ``sources`` tables to ``process_batch`` once.

    ``process_batch`` receives a ``Logs`` with those tables restricted to the batch's files, so some may be empty.

    Normally only ``process_batch`` reads the files. If it fails, the batch's files are inspected, each corrupt or
    missing file is quarantined as ``bad_file``, and the same load is retried without them. The file list and the
    inspection results are persisted first, so a restart at any point neither loses nor duplicates a quarantine
    entry. If no bad file is found, the error is re-raised and stops the query.
    """
    folder = LogFolder(logs.spark, logs.folder)
    registry_prefix = f"{folder.uri}/{'+'.join(sources)}/{name}"
    file_registry, bad_file_registry = (
        IngestedFileRegistry(warehouse, f"{registry_prefix}/{kind}")
        for kind in ("all", "bad")
    )
    subfolders = {source: f"{source}.parquet" for source in sources}

    def load_or_find_bad_files(files: DataFrame, load: Load) -> DataFrame | None:
        paths = [path for (path,) in files.collect()]
        batch_logs = logs
        try:
            for source, subfolder in subfolders.items():
                batch_logs = batch_logs.with_files(
                    source, [path for path in paths if path.startswith(subfolder)]
                )
            process_batch(batch_logs, load)
        except JOB_FAILURES:
            bad_files, bad_file_count = materialize_with_count(
                folder.inspect(files, parquet=True).filter("problem IS NOT NULL")
            )
            if not bad_file_count:
                raise
            log.warning(
                "%d files for %s are unreadable; loading the others",
                bad_file_count,
                name,
            )
            return bad_files
        return None

    def handle_batch(batch: DataFrame, load: Load) -> None:
        if not file_registry.table.has(load):
            # Compact before appending: if this batch is retried, it needs its own file list.
            file_registry.fold()
            file_registry.table.append(batch, load)
        files = file_registry.of(load)
        for attempt in count():
            attempt_load = load.part(f"unreadable-{attempt}")
            if not bad_file_registry.table.has(attempt_load):
                if (bad_files := load_or_find_bad_files(files, load)) is None:
                    return
                bad_file_registry.table.append(bad_files, attempt_load)
            for source, subfolder in subfolders.items():
                source_bad_files = bad_file_registry.of(attempt_load).filter(
                    f"startswith({FILE_PATH}, {literal(subfolder)})"
                )
                quarantine_files(
                    warehouse, source_bad_files, source, attempt_load.part(source)
                )
            files = files.join(
                bad_file_registry.of(attempt_load), FILE_PATH, "left_anti"
            )

    rate_limit = (
        {"maxBytesPerTrigger": bytes_per_batch}
        if bytes_per_batch
        else {"maxFilesPerTrigger": FILES_PER_BATCH}
    )
    file_stream = union_all(
        folder.landed_in(subfolder, **rate_limit) for subfolder in subfolders.values()
    )
    return start_foreach_batch(file_stream, warehouse, name, handle_batch, interval)
