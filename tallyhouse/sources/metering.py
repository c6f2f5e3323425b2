"""Meter parser responses to verify that an interrupted run is never billed twice for the same response."""

from __future__ import annotations

import multiprocessing
import os
import signal
import uuid
from contextlib import suppress
from pathlib import Path
from typing import NoReturn

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import resolve_arrow_path
from tallyhouse.sources.folders import sha256_of
from tallyhouse.sources.parsers import Parser


class ParserCallMeter:
    """A call log in ``folder``. Parser processes write to it directly, so it must be on a shared mount."""

    def __init__(self, folder: str):
        filesystem, path = resolve_arrow_path(folder)
        if not isinstance(filesystem, fs.LocalFileSystem):
            raise ValueError(
                f"a parser's record needs a shared mount, which {folder} is not"
            )
        self._answers = Path(path, "answers")
        self._tickets = Path(path, "tickets")
        for directory in (self._answers, self._tickets):
            directory.mkdir(parents=True, exist_ok=True)

    def metered(
        self, parser: Parser, attempt: int, stop_after: int | None = None
    ) -> Parser:
        """Wrap ``parser`` to log each response. After ``stop_after`` responses, any further call kills its task."""
        remaining_tickets = iter(range(stop_after or 0))

        def metered_parser(content: bytes) -> bytes:
            if stop_after and self.has_given(stop_after):
                _kill_python_worker()
            payload = parser(content)
            if stop_after and not any(map(self._take, remaining_tickets)):
                _kill_python_worker()
            (self._answers / uuid.uuid4().hex).write_text(
                f"{sha256_of(content)},{attempt}\n"
            )
            return payload

        return metered_parser

    def has_given(self, response_limit: int) -> bool:
        """Return whether an attempt capped at ``response_limit`` responses has reached that limit."""
        return not response_limit or (self._tickets / str(response_limit - 1)).exists()

    def answers(self, spark: SparkSession) -> DataFrame:
        """Return one (``content_sha256``, ``attempt``) row per logged response."""
        return spark.read.schema("content_sha256 string, attempt int").csv(
            f"file:{self._answers}"
        )

    def _take(self, ticket: int) -> bool:
        with suppress(FileExistsError):
            (self._tickets / str(ticket)).touch(exist_ok=False)
            return True
        return False


def _kill_python_worker() -> NoReturn:
    """Kill this parser process's parent Python worker with SIGKILL, so no cleanup runs, then exit."""
    worker_pid = multiprocessing.parent_process().pid
    if os.getppid() == worker_pid:
        with suppress(ProcessLookupError):
            os.kill(worker_pid, signal.SIGKILL)
    os._exit(1)
