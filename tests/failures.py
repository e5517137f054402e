"""Fault injection helpers that simulate job crashes around table commits."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from gaugefold.sources.partitioned import PartitionedTable


class Crash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crashing_commits(
    planned: Callable[[PartitionedTable], list[bool]],
) -> Iterator[None]:
    """Inject the table's next ``planned`` crash on each non-empty commit: False crashes before it, True after."""
    original_commit = PartitionedTable.commit

    def commit_with_crash(table, base, staged=None, **kwargs):
        pending_crashes = planned(table) if staged and staged.partitions else []
        if not pending_crashes or pending_crashes[0]:
            original_commit(table, base, staged, **kwargs)
        if pending_crashes:
            pending_crashes.pop(0)
            raise Crash(table.path)

    with patch.object(PartitionedTable, "commit", commit_with_crash):
        yield


def crash_on_commit(table_name: str, after: bool = False):
    """Raise `Crash` just before, or just ``after``, rows are committed to the named table."""
    return crashing_commits(
        lambda table: [after] if table.path.endswith(f"/{table_name}") else []
    )
