"""Write-ahead journal that persists billable parser responses until their run commits them to a table.

Spark exposes task output only after the whole job finishes, and parsing a backlog can take days. Tasks
therefore also write each pruned response to its own small file as it arrives, keyed by content hash:

    <folder>/<run>/<first two hex digits of the hash>/<content_sha256>

Retried tasks and later runs check the journal before making a billable call. Entries are looked up
by key and never listed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyarrow import fs
from pyspark.sql import SparkSession

from tallyhouse.sources.filesystem import Location, resolve_arrow_path


@dataclass(frozen=True)
class ResponseJournal:
    """Journal entries for the current ``run`` and for ``unfinished`` runs that started before it."""

    folder: str
    run: str
    unfinished: Sequence[str]

    def find(self, content_sha256: str, extra_paths: Sequence[str]) -> dict | None:
        """Look up this run's entry, even a failure, falling back to an earlier response covering ``extra_paths``."""
        if current_entry := self._read(self.run, content_sha256):
            return current_entry
        for entry in filter(
            None, (self._read(run_id, content_sha256) for run_id in self.unfinished)
        ):
            if "answer" in entry and set(extra_paths) <= set(entry["extra_paths"]):
                return entry | {"answer_from": "earlier_run"}
        return None

    def save(self, entry: dict) -> None:
        filesystem, path = self._place(self.run, entry["content_sha256"])
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(path, compression=None) as stream:
            stream.write(json.dumps(entry).encode())

    def is_running(self) -> bool:
        """Check the run's marker file. A cancelled task's Python worker runs until its next write, so it must poll."""
        filesystem, base_path = self._root
        return filesystem.get_file_info(f"{base_path}/{self.run}/running").is_file

    def _read(self, run_id: str, content_sha256: str) -> dict | None:
        """Read an entry, returning None if it is missing or partially written (invalid JSON)."""
        filesystem, path = self._place(run_id, content_sha256)
        try:
            with filesystem.open_input_stream(path, compression=None) as stream:
                return json.loads(stream.read())
        except (FileNotFoundError, json.JSONDecodeError):
            return None

    def _place(self, run_id: str, content_sha256: str) -> tuple[fs.FileSystem, str]:
        filesystem, base_path = self._root
        return filesystem, f"{base_path}/{run_id}/{content_sha256[:2]}/{content_sha256}"

    @cached_property
    def _root(self) -> tuple[fs.FileSystem, str]:
        return resolve_arrow_path(self.folder)


@contextmanager
def open_journal(spark: SparkSession, folder: str) -> Iterator[ResponseJournal]:
    """Open a journal for one run. Its entries are deleted on success and retained after any failure or interruption."""
    journal = ResponseJournal(
        str(Location(spark, folder)), uuid.uuid4().hex, Location(spark, folder).names()
    )
    running_marker = Location(spark, f"{folder}/{journal.run}/running")
    running_marker.create_once("")
    try:
        yield journal
    finally:
        running_marker.remove()
    Location(spark, f"{folder}/{journal.run}").remove()
