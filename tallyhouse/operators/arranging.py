"""Cluster the document tables into files with narrow PO ranges, so that lookups can skip most files.

A clustered table consists of a few sorted *runs*, each a folder of files produced by one sort on ``po``.
Loads and deletions add unclustered files, which every lookup must scan. Clustering compacts those into a
new run, together with any runs that are not much larger. The number of runs and the number of rewrites
per row are therefore logarithmic, and a small load never rewrites the table's history.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.model import (
    DOCUMENT_TABLES,
    DOCUMENT_TYPES,
    ID_TYPE,
    MONEY_SUM_TYPE,
    TEXT_TYPE,
    Table,
)
from tallyhouse.operators.skew import with_running_aggregates, first_after, sum_before
from tallyhouse.operators.stored import aggregate, union_all
from tallyhouse.sources.data_files import KeyFilter
from tallyhouse.sources.tables import Transaction, Tables, TableStore
from tallyhouse.workspace import run_concurrently, materialize

# One row per file of each run. Files are immutable, so a row stays valid as long as its file is active.
PO_RANGES = Table.of(
    "po_ranges",
    table_name=TEXT_TYPE,
    run=TEXT_TYPE,
    data_file=TEXT_TYPE,
    first_po=TEXT_TYPE,
    last_po=TEXT_TYPE,
    row_count=ID_TYPE,
)

# Target number of files per run, subject to the minimum and maximum rows per file.
FILES_PER_RUN = 64
MIN_FILE_ROWS = 320
MAX_FILE_ROWS = 4_000_000

# A run is not rewritten if its row count reaches both multiples: of the rows being sorted and of its largest file.
COMPACTED_RUN_RATIO = 4
COMPACTED_RUN_FILES = 40


def cluster_by_po(store: TableStore, max_file_rows: int = MAX_FILE_ROWS) -> None:
    """Sort the document tables' unclustered files into runs. Rows are unchanged, and the commit is atomic."""

    def cluster_tables(change: Transaction) -> None:
        ranges_df = _get_active_file_ranges(change.base)
        runs = aggregate(
            ranges_df,
            ["table_name", "run"],
            paths="collect_set(path)",
            rows="sum(row_count)",
            largest="max(row_count)",
        ).collect()
        sort_table = partial(
            _sort_unclustered_files, change, runs=runs, max_file_rows=max_file_rows
        )
        new_runs = run_concurrently(
            store.spark, (partial(sort_table, table) for table in DOCUMENT_TABLES)
        )
        if new_ranges := [
            _compute_file_ranges(change.base, table, run)
            for table, run in zip(DOCUMENT_TABLES, new_runs)
            if run
        ]:
            change.replace(
                {
                    PO_RANGES: union_all(
                        [_get_active_file_ranges(change.result()), *new_ranges]
                    ).hint("rebalance")
                }
            )

    store.update(cluster_tables)


def read_rows_by_po(tables: Tables, po_numbers: DataFrame | Sequence[str]) -> DataFrame:
    """Return the rows of all four document tables that match ``po_numbers``.

    ``po_numbers`` is a list or a DataFrame of any size with a ``po`` column. Clustered files whose range
    contains none of the requested POs are skipped.
    """
    if not isinstance(po_numbers, DataFrame):
        po_numbers = tables.spark.createDataFrame(
            pa.table({"po": pa.array(po_numbers, pa.string())})
        )
    po_filter = KeyFilter(po_numbers.select("po"))
    return po_filter.pick(
        _union_document_tables(
            _prune_files(tables, po_filter.values) if tables.has(PO_RANGES) else tables
        )
    )


def compute_lookup_costs(tables: Tables) -> DataFrame:
    """Return the row count, total amount, table file count and rows a lookup scans, per clustered table and PO."""
    ranges_df = materialize(_get_active_file_ranges(tables))
    totals_df = aggregate(
        _union_document_tables(tables).where("po IS NOT NULL"),
        ["table_name", "po"],
        row_count="count(*)",
        amount_sum=f"CAST(coalesce(sum(amount), 0) AS {MONEY_SUM_TYPE})",
        turn="1",
    )
    # Sweep line in PO order: add each file's row count before its first PO and subtract it after its last.
    boundaries_df = ranges_df.where("first_po IS NOT NULL").selectExpr(
        "table_name",
        "stack(2, first_po, 0, row_count, last_po, 2, -row_count) AS (po, turn, change)",
    )
    events_df = materialize(union_all([totals_df, boundaries_df]))
    running_totals_df = with_running_aggregates(
        events_df, ["table_name"], ["po", "turn"], rows_read=sum_before(F.col("change"))
    )
    return (
        running_totals_df.where("turn = 1")
        .join(
            aggregate(ranges_df, ["table_name"], table_files="count(*)"), "table_name"
        )
        .select(
            "table_name", "po", "row_count", "amount_sum", "table_files", "rows_read"
        )
    )


def describe_runs(tables: Tables) -> DataFrame:
    """Return each clustered table's run, file and row counts, and the row count of its largest file."""
    return aggregate(
        _get_active_file_ranges(tables),
        ["table_name"],
        runs="count(DISTINCT run)",
        table_files="count(*)",
        row_count="sum(row_count)",
        largest_file_rows="max(row_count)",
    )


def _sort_unclustered_files(
    change: Transaction, table: Table, runs: Sequence[Row], max_file_rows: int
) -> str | None:
    """Compact unclustered files and small runs into a new run. Return its path, or None if there is nothing to sort."""
    existing_runs = sorted(
        (run for run in runs if run.table_name == table.name), key=lambda run: run.rows
    )
    clustered_paths = {path for run in existing_runs for path in run.paths}
    rewrite_paths = [
        path for path in change.base.paths(table) if path not in clustered_paths
    ]
    row_count = change.base.read(table, rewrite_paths).count()
    for run in existing_runs if row_count else []:
        if run.rows < max(
            COMPACTED_RUN_RATIO * row_count, COMPACTED_RUN_FILES * run.largest
        ):
            rewrite_paths = rewrite_paths + run.paths
            row_count = row_count + run.rows
    retained_paths = sorted(clustered_paths - set(rewrite_paths))
    if not row_count:
        if retained_paths and rewrite_paths:
            change.folders[table.name] = retained_paths
        return None

    num_files = math.ceil(
        row_count / min(max(row_count / FILES_PER_RUN, MIN_FILE_ROWS), max_file_rows)
    )
    # Include the row id in the sort key so that a skewed PO, such as a standing order, can span several files.
    sort_columns = ["po", table.columns[0]]
    sorted_df = (
        change.base.read(table, rewrite_paths)
        .repartitionByRange(num_files, *sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    run = change.write(table, sorted_df, "-by-po")
    change.folders[table.name] = [*retained_paths, run]
    return run


def _compute_file_ranges(tables: Tables, table: Table, run: str) -> DataFrame:
    data_file = F.concat(F.lit(f"{run}/"), "_metadata.file_name").alias("data_file")
    run_df = tables.read(table, [run]).select("po", data_file)
    ranges_df = aggregate(
        run_df,
        ["data_file"],
        first_po="min(po)",
        last_po="max(po)",
        row_count="count(*)",
    )
    return ranges_df.withColumns({"table_name": F.lit(table.name), "run": F.lit(run)})


def _get_active_file_ranges(tables: Tables) -> DataFrame:
    """Return each active file's PO range and the ``path`` its table references: the run folder or the file itself."""
    active_paths = pa.array(
        [path for table in DOCUMENT_TABLES for path in tables.paths(table)], pa.string()
    )
    ranges_df = tables.read(PO_RANGES).selectExpr(
        "*", "explode(array(run, data_file)) AS path"
    )
    return ranges_df.join(
        tables.spark.createDataFrame(pa.table({"path": active_paths})),
        "path",
        "left_semi",
    )


def _prune_files(tables: Tables, po_numbers: DataFrame) -> Tables:
    """Exclude clustered files whose range contains none of ``po_numbers``. Only file names are collected to the driver."""
    range_starts_df = _get_active_file_ranges(tables).selectExpr(
        "first_po AS po", "false AS asked", "last_po", "path", "data_file"
    )
    events_df = materialize(
        union_all(
            [range_starts_df, po_numbers.selectExpr("po", "true AS asked")]
        ).selectExpr("*", "0 AS sweep")
    )
    next_po_df = with_running_aggregates(
        events_df,
        ["sweep"],
        ["po", "asked"],
        next_asked=first_after(F.when(F.col("asked"), F.col("po"))),
    )
    matching_files_expr = "collect_list(if(next_asked <= last_po, data_file, NULL))"
    files_by_path = dict(
        aggregate(
            next_po_df.where("NOT asked"), ["path"], files=matching_files_expr
        ).collect()
    )
    folders = {
        t.name: [
            file for path in tables.paths(t) for file in files_by_path.get(path, [path])
        ]
        for t in DOCUMENT_TABLES
    }
    return replace(tables, folders=folders)


def _union_document_tables(tables: Tables) -> DataFrame:
    sources = []
    for doc_type in DOCUMENT_TYPES:
        sources.append(
            (
                doc_type.summary,
                doc_type.doc_id,
                doc_type.doc_id,
                doc_type.number,
                "total",
            )
        )
        sources.append(
            (
                doc_type.lines,
                doc_type.line_id,
                doc_type.doc_id,
                "product_code",
                "extension",
            )
        )
    return union_all(
        tables.read(table)
        .selectExpr(f"'{table.name}'", row_id, "po", doc_id, label, amount)
        .toDF("table_name", "row_id", "po", "doc_id", "label", "amount")
        for table, row_id, doc_id, label, amount in sources
    )
