"""Parquet registry of the files a warehouse has ingested from a folder. New files are found with an anti join."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from logloom.storage.tables import LOAD_ID, Load, Table, Warehouse

LOADS_PER_FOLD = 100

_FILE_IDENTITY_COLUMNS = ["file_path", "size"]


class InputFileChangedError(RuntimeError):
    """Raised when an ingested file has changed, since its new rows cannot be distinguished from those already loaded."""


class IngestedFileRegistry:
    """Tracks ingested files with one row per ``file_path``, partitioned by load.

    A load's files are registered before their rows are written to any table, so a retry processes the same files.
    """

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        self.folder = folder
        self.table = Table(
            warehouse.spark, f"{warehouse.path}/_taken_files/{Load(folder).id}"
        )

    def new_among(self, listing: DataFrame) -> DataFrame:
        """Return the files in ``listing`` that are not part of any committed load.

        The registry is never broadcast, as that would send every ingested file path through the driver on each batch.
        """
        if not self.table.exists():
            return listing
        return listing.join(
            self.table.read(finished_only=True).hint("merge"),
            listing.columns,
            "left_anti",
        )

    def of(self, *loads: Load) -> DataFrame:
        """Return the files registered for the given loads."""
        return self.table.read(f"{LOAD_ID}={load.id}" for load in loads)

    def fold(self) -> None:
        """Compact the per-load partitions once ``LOADS_PER_FOLD`` have accumulated, to keep registry reads fast.

        Compacted loads must not be retried.
        """
        uncompacted = [
            name
            for name in self.table.partitions()
            if name.startswith(f"{LOAD_ID}={Load.kind}-")
        ]
        if len(uncompacted) >= LOADS_PER_FOLD:
            committed_folders = self.table.load_folders(uncompacted)
            self.table.replace(committed_folders, self.table.read(committed_folders))


class FileGroups(IngestedFileRegistry):
    """Tracks files and their ``size`` in numbered groups that multiple jobs consume independently.

    Every consumer sees the same groups, so a file is written only once even when jobs share a table.
    Files in the ``unreadable`` table are excluded from all groups, and are treated as new if their size changes.
    """

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        super().__init__(warehouse, folder)
        self.unreadable = Table(warehouse.spark, f"{self.table.folder.path}-unreadable")

    def files(self, group_numbers: range) -> DataFrame:
        """Return the readable files in the given groups."""
        return self._readable(
            self.of(*(Load(self.folder, number) for number in group_numbers))
        )

    def paths(self, group_numbers: range) -> list[str]:
        """Collect the groups' readable file paths to the driver, where Spark's reader needs them."""
        return [
            path for (path,) in self.files(group_numbers).select("file_path").collect()
        ]

    def unfinished(self, consumer: str) -> range:
        """Return the numbers of the groups that ``consumer`` has not yet committed."""
        first_pending = group_count = len(self.table.input_loads())
        while first_pending and not self.table.folder.has(
            _commit_marker_path(consumer, first_pending - 1)
        ):
            first_pending -= 1
        return range(first_pending, group_count)

    def work_through(
        self, listing: DataFrame, consumer: str
    ) -> Iterator[tuple[int, list[str]]]:
        """Register new files in ``listing`` as the next group, then yield the ``unfinished`` groups, oldest first.

        A group is committed when the consumer requests the next one.
        """
        group_count = len(self.table.input_loads())
        new_files = self.new_among(listing)
        if not group_count or not new_files.isEmpty():
            if group_count and (
                changed_file := new_files.join(
                    self.files(range(group_count)), "file_path", "left_semi"
                ).first()
            ):
                raise InputFileChangedError(
                    f"{changed_file.file_path} has changed since it was loaded; land new rows as new files"
                )
            self.table.append(new_files, Load(self.folder, group_count))
        for number in self.unfinished(consumer):
            yield number, self.paths(range(number, number + 1))
            self.table.folder.write(_commit_marker_path(consumer, number), b"")

    def _readable(self, files: DataFrame) -> DataFrame:
        if not self.unreadable.exists():
            return files
        return files.join(
            self.unreadable.read(finished_only=True),
            _FILE_IDENTITY_COLUMNS,
            "left_anti",
        )


def _commit_marker_path(consumer: str, number: int) -> str:
    return f"_receipts/{Load(consumer, number).id}"
