"""Parquet tables with declared schemas and atomic multi-table commits.

Parquet cannot append to two tables atomically, yet a summary must never be visible without its
lines. A job therefore stages data in new directories, then commits a small numbered version file
listing every table's paths. A job that stops before committing leaves no visible changes.
Concurrency is optimistic: if two jobs try to commit the same version, one must retry.

    <root>/data/<table>/<id>/*.parquet
    <root>/versions/<number>.json
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import Table
from tallyhouse.sources.filesystem import Location
from tallyhouse.workspace import run_concurrently, new_folder_path

log = logging.getLogger(__name__)

# Upserted tables are merge-on-read, so they are compacted once they reach this many directories.
MAX_UPSERT_FOLDERS = 16

# ``merge_small_folders`` compacts this many directories of one generation into one of the next generation.
FOLDERS_PER_MERGE = 8


@dataclass(frozen=True)
class Tables:
    """A consistent, immutable snapshot of a set of tables."""

    spark: SparkSession
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    version: int = 0
    notes: Mapping[str, int] = field(default_factory=dict)

    def paths(self, table: Table) -> list[str]:
        return self.folders.get(table.name, [])

    def has(self, table: Table) -> bool:
        return bool(self.paths(table))

    def pinned_paths(self, table: Table) -> list[str]:
        """Return paths pinned to the table's current rows. A store's directories are already immutable."""
        return self.paths(table)

    def read(self, table: Table, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only the given ``paths``. Returns an empty DataFrame if it was never written."""
        paths = self.paths(table) if paths is None else paths
        if not paths:
            null_columns = (
                F.lit(None).cast(f.data_type).alias(f.name) for f in table.fields
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        if not table.upsert_key or len(paths) == 1:
            return self.spark.read.schema(table.schema).parquet(*paths)
        return (
            self.spark.read.schema(f"{table.schema}, row_version bigint")
            .parquet(*paths)
            .groupBy(*table.upsert_key)
            .agg(F.max_by(F.struct(*table.columns), "row_version").alias("newest"))
            .select("newest.*")
        )

    def since(self, earlier: Tables) -> Tables:
        """Return a view of only the data written after the ``earlier`` snapshot."""
        old_paths = {path for paths in earlier.folders.values() for path in paths}
        new_folders = {
            name: [p for p in paths if p not in old_paths]
            for name, paths in self.folders.items()
        }
        return replace(self, folders=new_folders)

    def register_views(self, tables: Iterable[Table]) -> None:
        """Register the tables as temporary views for ``spark.sql``."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)


@dataclass(frozen=True)
class PlainTables(Tables):
    """A read-only directory that stores each table as ``<name>.parquet``."""

    root: str = "."

    def paths(self, table: Table) -> list[str]:
        return [f"{self.root}/{table.name}.parquet"]

    def has(self, table: Table) -> bool:
        return Location(self.spark, self.paths(table)[0]).exists()

    def pinned_paths(self, table: Table) -> list[str]:
        return sorted(map(unquote, self.read(table).inputFiles()))


def open_tables(spark: SparkSession, source: str) -> Tables:
    """Open a table store's latest snapshot, falling back to a directory of plain Parquet tables."""
    root = Location(spark, source)
    if not root.exists():
        raise FileNotFoundError(f"no tables at {source}")
    if Location(spark, f"{source}/versions").exists():
        return TableStore(spark, source).latest()
    return PlainTables(spark, root=str(root))


class TableStore:
    """A directory of tables that are committed together in sequentially numbered versions."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(Location(spark, root or new_folder_path(spark, "tables")))

    def version_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/versions/{version:010d}.json")

    def at(self, version: int) -> Tables:
        """Return the snapshot as of ``version``. Version 0 is empty."""
        metadata = json.loads(self.version_file(version).read_text()) if version else {}
        return Tables(self.spark, version=version, **metadata)

    def latest(self) -> Tables:
        """Return the latest snapshot. Versions are contiguous, so a binary search avoids a directory listing."""
        low, high = 0, 1
        while self.version_file(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.version_file(mid).exists():
                low = mid
            else:
                high = mid
        return self.at(low)

    def begin(self) -> Transaction:
        return Transaction(self, self.latest())

    def update(self, write_fn: Callable[[Transaction], object]) -> Tables:
        """Run ``write_fn`` in a transaction and commit it, retrying whenever another job commits first.

        Returns only the rows written by this update.
        """
        while True:
            txn = self.begin()
            write_fn(txn)
            if txn.publish():
                log.info("tables are up to date in %s", self.root)
                return txn.result().since(txn.base)
            log.info(
                "%s moved past version %d; trying again", self.root, txn.base.version
            )
            txn.discard()

    def save(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite one table and read it back."""
        return self.update(lambda txn: txn.replace({table: rows})).read(table)

    def compact(self, tables: Iterable[Table]) -> None:
        """Rewrite tables fragmented by many small appends."""
        tables_to_compact = tuple(tables)
        self.update(
            lambda txn: txn.replace(
                {t: txn.base.read(t).hint("rebalance") for t in tables_to_compact}
            )
        )

    def merge_small_folders(self, tables: Iterable[Table]) -> None:
        """Run tiered compaction to keep each table's directory count logarithmic in the number of appends.

        Each row is rewritten once per generation. Files shared with a source are not compacted.
        """
        snapshot = self.latest()
        for table in tables:
            generation = 0
            while (
                len(self._generation(snapshot, table, generation)) >= FOLDERS_PER_MERGE
            ):
                self.update(partial(self._merge, table, generation))
                snapshot = self.latest()
                generation = generation + 1

    def _generation(self, snapshot: Tables, table: Table, generation: int) -> list[str]:
        path_pattern = (
            re.escape(f"{self.root}/data/{table.name}/")
            + "[0-9a-f]+"
            + "-merged" * generation
        )
        return [
            path for path in snapshot.paths(table) if re.fullmatch(path_pattern, path)
        ]

    def _merge(self, table: Table, generation: int, txn: Transaction) -> None:
        input_paths = self._generation(txn.base, table, generation)
        if len(input_paths) > 1:
            merged_path = txn.write(
                table, txn.base.read(table, input_paths), "-merged" * (generation + 1)
            )
            txn.folders[table.name] = [
                *(p for p in txn.base.paths(table) if p not in input_paths),
                merged_path,
            ]


class Transaction:
    """Writes staged on top of the ``base`` snapshot, invisible to readers until committed.

    ``notes`` holds metadata counters that are committed together with the data.
    """

    def __init__(self, store: TableStore, base: Tables):
        self.store = store
        self.base = base
        self.folders = dict(base.folders)
        self.notes = dict(base.notes)
        self._made: list[str] = []

    def write(self, table: Table, rows: DataFrame, suffix: str = "") -> str:
        """Write rows to a new directory, which is not part of the table until it is added to ``folders``."""
        conformed_df = conform_to_schema(rows, table)
        if table.upsert_key:
            conformed_df = conformed_df.selectExpr(
                "*", f"{self.base.version + 1}L AS row_version"
            )
        path = f"{self.store.root}/data/{table.name}/{uuid.uuid4().hex}{suffix}"
        self._made.append(path)
        bloom_options = {
            f"parquet.bloom.filter.enabled#{column}": "true"
            for column in table.looked_up_by
        }
        conformed_df.write.options(**bloom_options).option(
            "parquet.bloom.filter.adaptive.enabled", "true"
        ).parquet(path)
        return path

    def append(self, rows: Mapping[Table, DataFrame]) -> Tables:
        """Append rows to tables, or upsert them where a table has an upsert key. Returns the written data."""
        written = self._write(rows)
        for table in rows:
            self.folders[table.name] = self.folders.get(table.name, []) + written.paths(
                table
            )
            if table.upsert_key and len(self.folders[table.name]) >= MAX_UPSERT_FOLDERS:
                self.replace({table: self.result().read(table)})
        return written

    def replace(self, rows: Mapping[Table, DataFrame]) -> Tables:
        """Overwrite tables. The old files are retained for readers of earlier versions."""
        written = self._write(rows)
        self.folders.update(written.folders)
        return written

    def result(self) -> Tables:
        """Return the snapshot that committing this transaction will produce."""
        return Tables(
            self.base.spark, dict(self.folders), self.base.version + 1, dict(self.notes)
        )

    def publish(self) -> bool:
        """Commit all writes atomically. Returns False if another transaction has committed since ``base``."""
        if (self.folders, self.notes) == (self.base.folders, self.base.notes):
            return True
        metadata_json = json.dumps(
            {"folders": self.folders, "notes": self.notes}, indent=1
        )
        return self.store.version_file(self.base.version + 1).create_once(metadata_json)

    def discard(self) -> None:
        """Delete the directories written by this uncommitted transaction."""
        for path in self._made:
            Location(self.base.spark, path).remove()

    def _write(self, rows: Mapping[Table, DataFrame]) -> Tables:
        spark = self.base.spark
        paths = run_concurrently(
            spark, (partial(self.write, *item) for item in rows.items())
        )
        return Tables(spark, {table.name: [path] for table, path in zip(rows, paths)})


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table's schema. A null in a required column fails the Spark action."""
    input_columns = set(rows.columns)
    select_exprs = []
    for column in table.fields:
        expr = f"`{column.name}`" if column.name in input_columns else "NULL"
        if column.required:
            expr = f"coalesce({expr}, raise_error('{table.name}.{column.name} is required'))"
        select_exprs.append(f"CAST({expr} AS {column.data_type}) AS `{column.name}`")
    return rows.selectExpr(*select_exprs)
