"""A commit log of versioned JSON snapshots of the warehouse. The highest version is current."""

from __future__ import annotations

import json
import threading
from collections.abc import Mapping
from typing import Any

from quayside.sources.storage import Storage

_FOLDER = "_commits"

_State = dict[str, dict[str, Any]]


class ConcurrentChange(RuntimeError):
    """Raised when another job changed the same table first. Rerun against the latest state."""


class CommitLog:
    """A job's snapshot of ``tables`` and ``marks``, updated with optimistic concurrency control.

    Commits from other jobs are preserved but are not visible until :meth:`refresh`. This prevents
    a job from overwriting a table based on a stale read.
    """

    def __init__(self, storage: Storage):
        self._storage = storage
        self._lock = threading.Lock()
        self.refresh()

    @property
    def tables(self) -> Mapping[str, dict]:
        return self._seen["tables"]

    @property
    def marks(self) -> Mapping[str, Any]:
        return self._seen["marks"]

    def refresh(self) -> None:
        with self._lock:
            self._number, self._newest = self._read_newest()
            self._seen = self._newest

    def commit(self, tables: Mapping[str, dict], marks: Mapping[str, Any]) -> None:
        """Atomically replace these entries. Each table's ``revision`` must increase by exactly 1."""
        update = {"tables": dict(tables), "marks": dict(marks)}
        with self._lock:
            self._refuse_if_stale(update)
            while not self._write_next(_merge_state(self._newest, update)):
                self._catch_up()
                self._refuse_if_stale(update)
            self._seen = _merge_state(self._seen, update)

    def _write_next(self, state: _State) -> bool:
        path = f"{_FOLDER}/{self._number + 1:010d}.json"
        if created := self._storage.create_text(path, json.dumps(state, indent=1)):
            self._number, self._newest = self._number + 1, state
        return created

    def _catch_up(self) -> None:
        version, state = self._read_newest()
        if version == self._number:
            raise OSError(
                f"Cannot write commit {version + 1} under {self._storage.root}"
            )
        self._number, self._newest = version, state

    def _refuse_if_stale(self, update: _State) -> None:
        tables = self._newest["tables"]
        marks = self._newest["marks"]
        conflicts = [
            name for name in update["marks"] if marks.get(name) != self.marks.get(name)
        ]
        for name, entry in update["tables"].items():
            if entry["revision"] != tables.get(name, {"revision": 0})["revision"] + 1:
                conflicts.append(name)
        if conflicts:
            raise ConcurrentChange(f"Changed by another job: {', '.join(conflicts)}")

    def _read_newest(self) -> tuple[int, _State]:
        filenames = self._storage.names(_FOLDER)
        if not filenames:
            return 0, {"tables": {}, "marks": {}}
        state_json = self._storage.read_text(f"{_FOLDER}/{filenames[-1]}")
        return int(filenames[-1].removesuffix(".json")), json.loads(state_json)


def _merge_state(state: _State, update: _State) -> _State:
    return {section: entries | update[section] for section, entries in state.items()}
