"""Read and rewrite only the Parquet files of a table that contain the given keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tallyhouse.model import Table
from tallyhouse.operators.skew import join_per_key
from tallyhouse.sources.tables import Transaction, Tables
from tallyhouse.workspace import run_concurrently

# Limits on the key count and bytes per key for predicate pushdown to the Parquet readers.
MAX_PUSHED_KEYS = 1000
MAX_PUSHED_BYTES = 256


class KeyFilter:
    """Filters rows by the non-null keys in a single-column DataFrame, matching on the column of the same name.

    Small key sets are pushed down as a predicate, so Parquet can skip row groups using min/max statistics,
    dictionaries and Bloom filters. Larger sets fall back to a join, with the same result.
    """

    def __init__(self, keys_df: DataFrame):
        [(self.column, data_type)] = keys_df.dtypes
        self.values = keys_df.dropna().distinct()
        string_expr = f"string({self.column})"
        hex_keys_df = self.values.selectExpr(
            f"if(octet_length({string_expr}) <= {MAX_PUSHED_BYTES}, hex({string_expr}), NULL)"
        )
        hex_keys = [row[0] for row in hex_keys_df.take(MAX_PUSHED_KEYS + 1)]
        in_list = ", ".join(
            f"CAST(string(X'{value}') AS {data_type})" for value in hex_keys
        )
        self.empty = not hex_keys
        self.pushed = len(hex_keys) <= MAX_PUSHED_KEYS and None not in hex_keys
        self._test = f"{self.column} IN ({in_list})" if hex_keys else "false"

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Apply the key predicate if it can be pushed down; otherwise return all rows."""
        return rows.where(self._test) if self.pushed else rows

    def pick(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys."""
        return self.narrow(rows) if self.pushed else self._join(rows, "left_semi")

    def omit(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match none of the keys."""
        return (
            rows.where(f"({self._test}) IS NOT TRUE")
            if self.pushed
            else self._join(rows, "left_anti")
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return join_per_key(rows, self.values, [self.column], how).select(*rows.columns)


def remove_rows(change: Transaction, keys_by_table: Mapping[Table, KeyFilter]) -> None:
    """Delete the rows matching each table's keys, rewriting only the affected files."""
    tables = change.result()
    targets = {
        table: keys
        for table, keys in keys_by_table.items()
        if tables.has(table) and not keys.empty
    }
    updated_paths = run_concurrently(
        tables.spark,
        (
            partial(_rewrite_without_keys, change, tables, *item)
            for item in targets.items()
        ),
    )
    change.folders.update(
        (table.name, paths) for table, paths in zip(targets, updated_paths)
    )


def _rewrite_without_keys(
    change: Transaction, tables: Tables, table: Table, keys: KeyFilter
) -> list[str]:
    affected_files_df = (
        keys.pick(tables.read(table).select(keys.column, "_metadata.file_path"))
        .select("file_path")
        .distinct()
    )
    affected_files = {
        _normalize_path(unquote(row.file_path)) for row in affected_files_df.collect()
    }
    if not affected_files:
        return tables.paths(table)
    affected_dirs, paths = {file.rpartition("/")[0] for file in affected_files}, []
    for path in tables.paths(table):
        is_affected = _normalize_path(path) in affected_dirs
        paths += (
            sorted(
                _normalize_path(unquote(file))
                for file in tables.read(table, [path]).inputFiles()
            )
            if is_affected
            else [path]
        )
    if unknown_files := affected_files - set(map(_normalize_path, paths)):
        raise FileNotFoundError(
            f"{min(unknown_files)} was read, but is not among the files of {table.name}"
        )
    rewritten_path = change.write(
        table, keys.omit(tables.read(table, sorted(affected_files))), "-rest"
    )
    return [
        *(path for path in paths if _normalize_path(path) not in affected_files),
        rewritten_path,
    ]


def _normalize_path(path: str) -> str:
    """Normalize ``scheme:///`` to ``scheme:/``, since Spark uses both for URIs without a host."""
    return path.replace(":///", ":/", 1)
