"""Fault injection helpers that simulate a crash between a table write and its commit, or between two renames."""

from __future__ import annotations

from contextlib import AbstractContextManager
from itertools import count
from unittest.mock import patch

from logloom.storage.folders import Folder
from logloom.storage.tables import Table


class Stop(Exception):
    """Raised to simulate a crash."""


def crash_before_commit(table_name: str) -> AbstractContextManager:
    """Return a context manager that makes every commit to ``table_name`` raise ``Stop``."""
    original_commit = Table._mark_finished

    def commit_or_crash(table: Table, *args) -> None:
        if table.folder.path.endswith(f"/{table_name}"):
            raise Stop(table_name)
        original_commit(table, *args)

    return patch.object(Table, "_mark_finished", commit_or_crash)


def crash_after_renames(max_renames: int) -> AbstractContextManager:
    """Return a context manager that allows ``max_renames`` file or folder renames; further attempts raise ``Stop``."""
    original_move, move_counter = Folder.move, count()

    def move_or_crash(folder: Folder, *args) -> None:
        if next(move_counter) >= max_renames:
            raise Stop(max_renames)
        original_move(folder, *args)

    return patch.object(Folder, "move", move_or_crash)
