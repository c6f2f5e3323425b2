"""Read a pending file's bytes in the task that needs them, so that only its location is distributed."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

from tallyhouse.sources.filesystem import resolve_arrow_path

# Takes a row with a file's location and returns its bytes, or None if the file no longer exists.
Reader = Callable[[dict], bytes | None]

ROWS_PER_READ = 64


class TreeReader:
    """Reads the file at ``file_path``, relative to a root directory."""

    def __init__(self, root: str):
        self._root = root

    def __call__(self, row: dict) -> bytes | None:
        filesystem, base_path = self._place
        try:
            with filesystem.open_input_stream(
                f"{base_path}/{row['file_path']}", compression=None
            ) as stream:
                return stream.read()
        except OSError:
            return None

    @cached_property
    def _place(self) -> tuple[fs.FileSystem, str]:
        return resolve_arrow_path(self._root)


class ParquetReader:
    """Reads the ``content`` at ``row_index`` of a ``data_file``. Sequential reads scan each row group once."""

    def __init__(self):
        self._file, self._ahead = None, range(0)

    def __call__(self, row: dict) -> bytes | None:
        data_file = row["data_file"]
        row_index = row["row_index"]
        if data_file != self._file or row_index not in self._ahead:
            self._file, (self._ahead, self._contents) = data_file, _read_row_group(
                data_file, row_index
            )
        self._ahead = range(row_index + 1, self._ahead.stop)
        return next(
            (
                content.as_py()
                for index, content in self._contents
                if index == row_index
            ),
            None,
        )


def _read_row_group(
    data_file: str, row_index: int
) -> tuple[range, Iterator[tuple[int, pa.Scalar]]]:
    """Return the index range and (index, content) pairs of the row group containing ``row_index``.

    Both are empty if the file is missing or no longer has that row.
    """
    filesystem, path = resolve_arrow_path(unquote(data_file))
    try:
        parquet_file = pq.ParquetFile(
            filesystem.open_input_file(path), buffer_size=1 << 20, pre_buffer=False
        )
    except FileNotFoundError:
        return range(0), iter(())
    offsets = [
        0,
        *accumulate(
            parquet_file.metadata.row_group(group).num_rows
            for group in range(parquet_file.num_row_groups)
        ),
    ]
    if row_index >= offsets[-1]:
        return range(0), iter(())
    group = bisect_right(offsets, row_index) - 1
    batches = parquet_file.iter_batches(
        ROWS_PER_READ, [group], ["content"], use_threads=False
    )
    return range(*offsets[group : group + 2]), enumerate(
        (content for batch in batches for content in batch[0]), offsets[group]
    )
