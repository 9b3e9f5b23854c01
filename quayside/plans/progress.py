"""Track the business-time windows loaded into each target to detect skipped runs.

The windows are committed atomically with the target's rows, so the two stay consistent.
"""

from __future__ import annotations

from datetime import datetime

from quayside.plans.runs import Runs
from quayside.sources.tables import Table
from quayside.sources.warehouse import Warehouse

_Window = tuple[datetime, datetime]


class EarlierRunMissing(RuntimeError):
    """Raised when loading a run into a target that is missing the preceding run."""


def get_loaded_windows(warehouse: Warehouse, table: Table) -> list[_Window]:
    """Return the sorted, half-open business-time windows that were merged into a target."""
    iso_windows = warehouse.mark(_mark_key(table), [])
    return [
        (datetime.fromisoformat(start), datetime.fromisoformat(end))
        for start, end in iso_windows
    ]


def get_high_watermark(warehouse: Warehouse, table: Table) -> datetime | None:
    """Return the logical time of the latest run merged into a target."""
    return max((end for _, end in get_loaded_windows(warehouse, table)), default=None)


def all_runs_loaded(warehouse: Warehouse, table: Table, runs: Runs) -> bool:
    """Return whether all of ``runs`` have been merged into a target."""
    loaded = get_loaded_windows(warehouse, table)
    return _merge_windows([*loaded, *runs.windows]) == loaded


def any_run_loaded(warehouse: Warehouse, table: Table, runs: Runs) -> bool:
    """Return whether any of ``runs`` overlaps a window already merged into a target."""
    loaded = get_loaded_windows(warehouse, table)
    return any(
        lower < end and start < upper
        for start, end in runs.windows
        for lower, upper in loaded
    )


def next_progress_mark(
    warehouse: Warehouse, table: Table, runs: Runs
) -> dict[str, list]:
    """Build the progress mark to commit with ``runs``. Raise if a preceding run is missing."""
    windows = get_loaded_windows(warehouse, table)
    for start, end in runs.windows:
        watermark = max(
            (upper for lower, upper in windows if lower <= start), default=start
        )
        if watermark < start:
            raise EarlierRunMissing(
                f"{table.name} lacks the rows from {watermark} to {start}"
            )
        windows = _merge_windows([*windows, (start, end)])
    return progress_mark(table, windows)


def progress_mark(table: Table, windows: list[_Window]) -> dict[str, list]:
    """Build the progress mark for ``windows``, e.g. for a target migrated from another system."""
    return {
        _mark_key(table): [
            [start.isoformat(), end.isoformat()]
            for start, end in _merge_windows(windows)
        ]
    }


def _merge_windows(windows: list[_Window]) -> list[_Window]:
    merged: list[_Window] = []
    for start, end in sorted(windows):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _mark_key(table: Table) -> str:
    return f"{table.name}: loaded"
