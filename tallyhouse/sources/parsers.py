"""Run a document parser with per-file fault isolation and prune its responses."""

from __future__ import annotations

import json
import multiprocessing
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from functools import lru_cache
from multiprocessing.connection import Connection, wait
from typing import NamedTuple

# Maps file content to JSON response bytes. Any exception marks that file as failed.
Parser = Callable[[bytes], bytes]

DEFAULT_TIMEOUT_SECONDS = 180


def embedded_answer(content: bytes) -> bytes:
    """Extract the precomputed response embedded in the stream object of a PDF-like file."""
    _, start_marker, remainder = content.partition(b"\nstream\n")
    response, end_marker, _ = remainder.rpartition(b"\nendstream")
    if not (content.startswith(b"%PDF-") and start_marker and end_marker):
        raise ValueError("not a PDF with an embedded answer")
    return response


def prune_response(payload: bytes, key_paths: Iterable[str]) -> bytes:
    """Prune a JSON response to ``key_paths``, so that it loads exactly as the full response would.

    Numeric literals are preserved verbatim. Values with an unexpected structure remain invalid, but
    their content is dropped. Malformed JSON yields empty bytes, which are also invalid JSON.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        text = payload.decode().removeprefix("\ufeff")
        root = json.loads(
            text,
            parse_int=str.encode,
            parse_float=str.encode,
            parse_constant=reject_constant,
        )
    except (ValueError, RecursionError):
        return b""
    return _prune_node(root, _build_path_tree(tuple(key_paths))).encode()


@dataclass
class _PathNode:
    """A node in a trie of key paths. ``is_end`` marks the end of a path; ``below`` maps segments to child nodes."""

    is_end: bool = False
    below: dict[str, _PathNode] = field(default_factory=dict)


@lru_cache(maxsize=1024)
def _build_path_tree(key_paths: tuple[str, ...]) -> _PathNode:
    root = _PathNode()
    for path in key_paths:
        node = root
        for segment in path.replace("[].", ".[].").split("."):
            node = node.below.setdefault(segment, _PathNode())
        node.is_end = True
    return root


def _prune_node(node: object, path_node: _PathNode) -> str:
    children = path_node.below
    if isinstance(node, dict):
        members = [
            f"{json.dumps(key)}:{_prune_node(node[key], children[key])}"
            for key in children
            if key in node
        ]
        # Where a line array is expected, only an empty object means "no lines", so others must stay non-empty.
        return (
            "{"
            + ",".join(members or ['"":null'] * bool(node and "[]" in children))
            + "}"
        )
    if isinstance(node, list):
        return (
            "["
            + ",".join(
                _prune_node(item, children["[]"]) for item in node if "[]" in children
            )
            + "]"
        )
    if not path_node.is_end and node != "":
        return "null"
    return node.decode() if isinstance(node, bytes) else json.dumps(node)


class ParserResult(NamedTuple):
    """The result of parsing ``file``. Exactly one of ``payload`` and ``error`` is set."""

    file: object
    payload: bytes | None
    error: str | None


class ParserPool:
    """Runs up to ``size`` parser calls concurrently, each in a child process.

    A hang or crash, even in native code, affects only that process; the next call starts a new one.
    Errors report only the exception type, since the message could contain document content.
    A process is not reused until its result is consumed, so an interruption loses at most ``size`` responses.
    """

    def __init__(self, parser: Parser, timeout: float, size: int = 1):
        self._parser = parser
        self._timeout = timeout
        self._size = size
        self._children: dict[Connection, multiprocessing.Process] = {}
        self._calls: dict[Connection, tuple[object, float]] = {}

    def submit(self, file: object, content: bytes) -> Iterator[ParserResult]:
        """Submit a call and yield completed results until the pool has a free slot."""
        pipe = self._idle() or self._start()
        self._calls[pipe] = file, time.monotonic() + self._timeout
        # If the child dies here, it surfaces as EOF on the pipe, just like a crash during the call.
        with suppress(OSError):
            pipe.send_bytes(content)
        yield from self._replies(patience=0)
        while len(self._calls) >= self._size:
            yield from self._replies(self._timeout)

    def finish(self) -> Iterator[ParserResult]:
        """Wait for all in-flight calls and yield their results."""
        while self._calls:
            yield from self._replies(self._timeout)

    def close(self) -> None:
        for pipe in list(self._children):
            self._stop(pipe)

    def _replies(self, patience: float) -> Iterator[ParserResult]:
        remaining_seconds = [
            deadline - time.monotonic() for _, deadline in self._calls.values()
        ]
        ready = wait(list(self._calls), max(0, min([patience, *remaining_seconds])))
        now = time.monotonic()
        for pipe, (file, deadline) in list(self._calls.items()):
            if pipe in ready or deadline <= now:
                del self._calls[pipe]
                yield ParserResult(file, *self._receive(pipe))

    def _receive(self, pipe: Connection) -> tuple[bytes | None, str | None]:
        try:
            if pipe.poll():
                return pipe.recv()
            error = f"parser gave no answer within {self._timeout} seconds"
        except (EOFError, OSError):
            error = "parser process ended unexpectedly"
        self._stop(pipe)
        return None, error

    def _idle(self) -> Connection | None:
        """Return a live, idle child's pipe, if any. Reap children that died idle so they cannot fail the next file."""
        for pipe in [pipe for pipe in self._children if pipe not in self._calls]:
            if self._children[pipe].is_alive():
                return pipe
            self._stop(pipe)
        return None

    def _start(self) -> Connection:
        context = multiprocessing.get_context("fork")
        pipe, child_pipe = context.Pipe()
        self._children[pipe] = context.Process(
            target=self._answer_calls, args=(child_pipe,)
        )
        self._children[pipe].start()
        child_pipe.close()
        return pipe

    def _stop(self, pipe: Connection) -> None:
        child = self._children.pop(pipe)
        child.kill()
        child.join()
        pipe.close()

    def _answer_calls(self, pipe: Connection) -> None:
        # Close the pipe ends inherited through fork so that every child sees EOF when the parent exits.
        for inherited_pipe in self._children:
            inherited_pipe.close()
        with suppress(EOFError, OSError):
            while True:
                pipe.send(self._attempt(pipe.recv_bytes()))

    def _attempt(self, content: bytes) -> tuple[bytes | None, str | None]:
        try:
            return bytes(memoryview(self._parser(content))), None
        except Exception as exc:
            return None, f"parser raised {type(exc).__name__}"
