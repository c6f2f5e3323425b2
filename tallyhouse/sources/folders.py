"""Discover documents at ``data/<vendor>/<invoices|oas>/<name>.pdf``, in a table or a directory tree.

Directory trees are listed and read on executors through Arrow's file systems (a shared mount, HDFS,
S3 or GCS). Spark's ``binaryFile`` source would collect the full listing on the driver, and it skips
empty files and names starting with ``.`` or ``_``, which also need a recorded outcome. If a directory
is too large for one task to list, a *manifest* (a table of paths) replaces the listing.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import DOCUMENT_TYPES, DocumentType
from tallyhouse.sources.contents import ParquetReader, Reader, TreeReader
from tallyhouse.sources.filesystem import resolve_arrow_path
from tallyhouse.workspace import materialize, task_count

TOP_FOLDER = "data"
LIST_BATCH_ROWS = 10_000

_CONTENT_HASH_EXPRS = (
    "* EXCEPT (content)",
    "bigint(length(content)) AS size_bytes",
    "sha2(content, 256) AS content_sha256",
)


def classify_files(
    files_df: DataFrame, kinds: Sequence[DocumentType] = DOCUMENT_TYPES
) -> DataFrame:
    """Filter to document files and derive ``vendor``, ``doc_type`` and ``source_file`` from ``file_path``."""
    folder_pattern = "|".join(doc_type.folder for doc_type in kinds)
    when_clauses = " ".join(
        f"WHEN '{doc_type.folder}' THEN '{doc_type.name}'" for doc_type in kinds
    )
    path_pattern = rf"\A{TOP_FOLDER}/[^/]+/({folder_pattern})/[^/]*\.(?i:pdf)\z"
    return files_df.where(f"file_path RLIKE r'{path_pattern}'").selectExpr(
        "*",
        "upper(split_part(file_path, '/', 2)) AS vendor",
        f"CASE split_part(file_path, '/', 3) {when_clauses} END AS doc_type",
        "split_part(file_path, '/', 4) AS source_file",
    )


@dataclass(frozen=True)
class PendingFiles:
    """Documents waiting to be parsed. Jobs operate on the small metadata ``catalog`` to avoid moving file content.

    The catalog is materialized. It has the columns of ``classify_files`` plus ``size_bytes``, ``modified_at``
    and ``content_sha256`` (null for unreadable files). Tasks fetch content through ``reader``, using the
    catalog's ``address`` columns. Content is only shuffled to tasks when the source is a ``table``.
    """

    catalog: DataFrame
    reader: Reader = itemgetter("content")
    address: Sequence[str] = ("file_path",)
    table: DataFrame | None = None

    @classmethod
    def of_table(
        cls, files_df: DataFrame, kinds: Sequence[DocumentType] = DOCUMENT_TYPES
    ) -> PendingFiles:
        """Build from any DataFrame with ``file_path``, ``modified_at`` and ``content`` columns."""
        return cls(
            materialize(
                classify_files(files_df, kinds).selectExpr(*_CONTENT_HASH_EXPRS)
            ),
            table=files_df,
        )

    @classmethod
    def in_parquet(cls, catalog_df: DataFrame) -> PendingFiles:
        """Build from rows returned by ``parquet_catalog``."""
        return cls(materialize(catalog_df), ParquetReader(), ("data_file", "row_index"))

    @classmethod
    def of_tree(
        cls,
        listing_df: DataFrame,
        root: str,
        kinds: Sequence[DocumentType] = DOCUMENT_TYPES,
    ) -> PendingFiles:
        """Build from a listing of ``root`` returned by ``list_tree`` or ``listed_in``."""
        metadata_df = describe_files(
            classify_files(listing_df.select("file_path"), kinds), root, hashed=True
        )
        return cls(
            materialize(classify_files(metadata_df, kinds)),
            TreeReader(_to_absolute_path(root)),
        )

    def where(self, condition: str) -> PendingFiles:
        return replace(self, catalog=self.catalog.where(condition))

    def dealt(self, selected_df: DataFrame, num_partitions: int) -> DataFrame:
        """Range-partition and sort rows by the ``address`` columns to balance tasks and match the read order."""
        if self.table is not None:
            selected_df = self.table.select("file_path", "content").join(
                materialize(selected_df), "file_path"
            )
        return selected_df.repartitionByRange(
            num_partitions, *self.address
        ).sortWithinPartitions(*self.address)


def parquet_catalog(
    scan: DataFrame, kinds: Sequence[DocumentType] = DOCUMENT_TYPES
) -> DataFrame:
    """Build a document catalog from a Parquet scan, replacing ``content`` with its data file and row index."""
    indexed_df = scan.selectExpr(
        "*", "_metadata.file_path AS data_file", "_metadata.row_index AS row_index"
    )
    return classify_files(indexed_df, kinds).selectExpr(*_CONTENT_HASH_EXPRS)


def sha256_of(content: bytes | None) -> str | None:
    return None if content is None else hashlib.sha256(content).hexdigest()


def list_tree(polls_df: DataFrame, root: str) -> DataFrame:
    """List the ``file_path`` of every file in the vendors' document directories.

    Rows in ``polls_df`` trigger the listing: a single row for a batch job, or a stream of ticks. Listing
    a directory cannot be split across tasks, so only names are fetched; ``describe_files`` adds the metadata.
    """
    location = _to_absolute_path(root)

    def list_vendor_folders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if sum(len(batch) for batch in batches):
            vendors = [
                name
                for name, is_file in _list_entries(location, TOP_FOLDER)
                if not is_file
            ]
            folders = [
                f"{TOP_FOLDER}/{name}/{doc_type.folder}"
                for name in vendors
                for doc_type in DOCUMENT_TYPES
            ]
            yield pa.record_batch({"folder": pa.array(folders, pa.string())})

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_rows = (
            {"file_path": f"{folder}/{name}"}
            for batch in batches
            for folder in batch["folder"].to_pylist()
            for name, is_file in _list_entries(location, folder)
            if is_file
        )
        while rows := list(islice(file_rows, LIST_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows)

    return (
        polls_df.mapInArrow(list_vendor_folders, "folder string")
        .repartition(task_count(polls_df.sparkSession), "folder")
        .mapInArrow(list_files, "file_path string")
    )


def listed_in(manifest: DataFrame, root: str) -> DataFrame:
    """Return the manifest's distinct ``file_path`` values, stripping the ``root`` prefix where present."""
    if not root:
        raise ValueError("a manifest needs the tree whose files it lists")
    prefix = f"{_to_absolute_path(root).rstrip('/')}/"
    path = F.col("file_path")
    relative_path = F.when(
        path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
    ).otherwise(path)
    return manifest.select(relative_path.alias("file_path")).distinct()


def describe_files(listing_df: DataFrame, root: str, hashed: bool = False) -> DataFrame:
    """Fetch ``size_bytes``, ``modified_at`` and, if ``hashed``, ``content_sha256`` for each ``file_path``.

    Paths that do not point to a file, such as stale manifest entries, are dropped.
    """
    location = _to_absolute_path(root)

    def fetch_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, base_path), reader = resolve_arrow_path(location), TreeReader(
            location
        )
        for batch in batches:
            file_infos = filesystem.get_file_info(
                [f"{base_path}/{path}" for path in batch["file_path"].to_pylist()]
            )
            digests = (
                [sha256_of(reader(row)) for row in batch.to_pylist()]
                if hashed
                else [None] * len(batch)
            )
            metadata = {
                "file_path": batch["file_path"],
                "size_bytes": pa.array([info.size for info in file_infos], pa.int64()),
                "nanos": pa.array([info.mtime_ns for info in file_infos], pa.int64()),
                "content_sha256": pa.array(digests, pa.string()),
            }
            yield pa.record_batch(metadata).filter(
                pa.array([info.is_file for info in file_infos], pa.bool_())
            )

    return (
        listing_df.select("file_path")
        .repartition(task_count(listing_df.sparkSession), "file_path")
        .mapInArrow(
            fetch_metadata,
            "file_path string, size_bytes bigint, nanos bigint, content_sha256 string",
        )
        .selectExpr(
            "* EXCEPT (nanos)", "timestamp_micros(nanos DIV 1000) AS modified_at"
        )
    )


def _to_absolute_path(root: str) -> str:
    return str(root) if "://" in str(root) else os.path.abspath(root)


def _list_entries(location: str, folder: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_file)`` for each entry in a directory."""
    filesystem, base_path = resolve_arrow_path(location)
    if filesystem.get_file_info(base_path).type != fs.FileType.Directory:
        raise FileNotFoundError(f"{location} is not a folder")
    path = f"{base_path}/{folder}"
    if filesystem.get_file_info(path).type != fs.FileType.Directory:
        return
    if isinstance(filesystem, fs.LocalFileSystem):
        # Arrow loads the full listing into memory; os.scandir streams a local directory of any size.
        with os.scandir(path) as entries:
            yield from ((entry.name, entry.is_file()) for entry in entries)
    else:
        yield from (
            (info.base_name, info.is_file)
            for info in filesystem.get_file_info(fs.FileSelector(path))
        )
