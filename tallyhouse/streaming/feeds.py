"""Utilities for starting streaming queries and reading stored tables as streams."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import count
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.model import TEXT_TYPE, Table
from tallyhouse.operators.stored import union_all
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.tables import Transaction, TableStore
from tallyhouse.workspace import (
    run_concurrently,
    materialize,
    scratch_scope,
    task_count,
)

T = TypeVar("T")

# State grows with the history, so store it in RocksDB rather than on the executor heap.
# No job emits output on a watermark advance alone, so no-data micro-batches are disabled.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

BYTES_PER_CORE_AND_BATCH = 256 * 1024 * 1024
FILES_PER_BATCH = 10_000

# Fingerprints (path, size, mtime) of the files a stream has processed. A replaced file gets a new one.
PROCESSED_FILES = Table.of("files_taken", state=TEXT_TYPE)
_FILE_STATE_EXPR = "concat_ws(' ', _metadata.file_path, _metadata.file_size, unix_micros(_metadata.file_modification_time))"

# A query copies the session config on startup, so queries must start one at a time.
_settings_lock = threading.Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query with trigger interval ``every``, or ``availableNow`` if omitted.

    ``STREAM_DEFAULTS`` and the default of one state partition per core apply only to this query
    and never override values set on the session.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = {
        **STREAM_DEFAULTS,
        "spark.sql.shuffle.partitions": str(task_count(spark)),
    }
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def make_idempotent_batch_writer(
    store: TableStore,
    checkpoint: str,
    prepare: Callable[[DataFrame], T],
    write: Callable[[Transaction, T], object],
    tables_to_compact: Sequence[Table],
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that prepares each micro-batch and writes it in a transaction.

    The batch ID is committed with the rows, so a replayed batch is skipped without scanning existing
    data. Small folders in ``tables_to_compact`` are compacted as they accumulate.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            Location(store.spark, f"{checkpoint}/metadata").read_text()
        )["id"]
        last_batch_key = f"last_batch_of_{query_id}"

        def write_if_new(txn: Transaction) -> None:
            if txn.notes.get(last_batch_key, -1) < batch_id:
                write(txn, prepared)
                if txn.folders != txn.base.folders:
                    txn.notes[last_batch_key] = batch_id

        with scratch_scope():
            # Even a replayed batch must be consumed so that Spark commits the query's state.
            prepared = prepare(batch_df)
            store.update(write_if_new)
        store.merge_small_folders(tables_to_compact)

    return process_batch


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files that appear at ``path``, regardless of their modification times."""
    return spark.readStream.schema(schema).option("maxFileAge", "100000d").parquet(path)


def stream_changed_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    transform: Callable[[DataFrame], DataFrame],
    work_dir: str,
    job: Callable[..., StreamingQuery],
) -> None:
    """Run a streaming job on the rows of a table's new and replaced Parquet files, in size-limited batches.

    Spark's file source tracks files by path only, but a single-file table can only grow by being
    replaced, so a change in size or mtime also counts as new here. Rows go through ``transform`` and are staged
    in ``work_dir/arrived``, which ``job(stream, checkpoint=...)`` reads. Unchanged files are not opened.

    Replacing a file or interrupting a run redelivers rows, so the job must deduplicate by key.
    """
    if not paths:
        raise FileNotFoundError("the source does not have the table to be followed")
    progress_store = TableStore(spark, f"{work_dir}/memory")
    listing_df = spark.read.load(list(paths), "binaryFile").selectExpr(
        f"{_FILE_STATE_EXPR} AS state", "_metadata.file_size"
    )
    changed_files = listing_df.join(
        progress_store.latest().read(PROCESSED_FILES), "state", "left_anti"
    ).collect()
    source_df = spark.read.schema(schema).parquet(*paths)

    def process_available() -> None:
        stream = read_parquet_stream(
            spark, f"{work_dir}/arrived/*", transform(source_df).schema
        )
        job(stream, checkpoint=f"{work_dir}/checkpoint").awaitTermination()

    # Drain rows staged by an interrupted run first: they may be stale and must not share a batch with newer versions.
    if Location(spark, f"{work_dir}/arrived").exists():
        process_available()
    for fingerprints in _batch_files_by_size(
        changed_files, BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    ):
        in_batch = F.expr(_FILE_STATE_EXPR).isin(fingerprints)
        transform(source_df.where(in_batch)).write.parquet(
            f"{work_dir}/arrived/{uuid.uuid4().hex}"
        )
        process_available()
        progress_store.update(
            partial(
                Transaction.append,
                rows={
                    PROCESSED_FILES: spark.createDataFrame(
                        pa.table({"state": fingerprints})
                    )
                },
            )
        )
        progress_store.merge_small_folders([PROCESSED_FILES])


def _batch_files_by_size(files: Iterable[Row], max_bytes: int) -> Iterator[list[str]]:
    fingerprints, batch_bytes = [], 0
    for file in files:
        if fingerprints and (
            batch_bytes + file.file_size > max_bytes
            or len(fingerprints) == FILES_PER_BATCH
        ):
            yield fingerprints
            fingerprints, batch_bytes = [], 0
        fingerprints.append(file.state)
        batch_bytes += file.file_size
    if fingerprints:
        yield fingerprints


def replay_history(
    history: Sequence[DataFrame],
    timestamp_col: str,
    work_dir: str,
    job: Callable[..., StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay stored rows that have not yet been delivered through a streaming job, in arrival order.

    The first column of each table is its key. New rows are split by ``timestamp_col`` into roughly
    equal batches, which move from ``work_dir/waiting`` to ``work_dir/arrived`` one at a time. After each
    move, ``job(*streams, checkpoint=...)`` processes the available data. A rerun with the same
    ``work_dir`` first finishes any interrupted run, then delivers the rows added since.

    Only ``timestamp_col`` is evaluated twice, so expensive inputs need not be materialized first.
    """
    spark, streams = history[0].sparkSession, []
    for source_idx, df in enumerate(history):
        Location(spark, f"{work_dir}/arrived/{source_idx}").make_folder()
        streams.append(
            read_parquet_stream(spark, f"{work_dir}/arrived/{source_idx}/*", df.schema)
        )

    def get_manifest(run_id: int) -> Location:
        return Location(spark, f"{work_dir}/runs/{run_id}.json")

    def deliver_batches(run_id: int) -> None:
        staging_dir, batch_count = json.loads(get_manifest(run_id).read_text())
        for batch_idx in range(batch_count):
            pending = {
                source_idx: Location(
                    spark, f"{staging_dir}/{source_idx}/batch={batch_idx}"
                )
                for source_idx in range(len(history))
            }
            if pending := {
                source_idx: partition
                for source_idx, partition in pending.items()
                if partition.exists()
            }:
                for source_idx, partition in pending.items():
                    partition.move_to(
                        Location(
                            spark,
                            f"{work_dir}/arrived/{source_idx}/{run_id}-{batch_idx}",
                        )
                    )
                process_available()

    def process_available() -> None:
        job(*streams, checkpoint=f"{work_dir}/checkpoint").awaitTermination()

    run_id = next(run_id for run_id in count() if not get_manifest(run_id).exists())
    with scratch_scope():
        undelivered_dfs = history
        if run_id:
            deliver_batches(run_id - 1)
            process_available()
            undelivered_dfs = [
                _get_undelivered_rows(df, f"{work_dir}/arrived/{source_idx}")
                for source_idx, df in enumerate(history)
            ]
        get_manifest(run_id).create_once(
            json.dumps(
                [
                    _split_into_batches(
                        undelivered_dfs, timestamp_col, work_dir, num_batches
                    ),
                    num_batches,
                ]
            )
        )
    deliver_batches(run_id)


def _get_undelivered_rows(rows: DataFrame, delivered_path: str) -> DataFrame:
    delivered_df = rows.sparkSession.read.schema(rows.schema).parquet(
        delivered_path, recursiveFileLookup=True
    )
    # Materialize first, or Spark would push the join down and shuffle upstream input such as raw parser responses.
    return materialize(
        materialize(rows).join(delivered_df, rows.columns[0], "left_anti")
    )


def _split_into_batches(
    history: Sequence[DataFrame], timestamp_col: str, work_dir: str, num_batches: int
) -> str:
    micros_expr = f"unix_micros({timestamp_col})"
    timestamps_df = union_all(df.selectExpr(f"{micros_expr} AS at") for df in history)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        timestamps_df.approxQuantile("at", probabilities, 0.01) if probabilities else []
    )
    batch_expr = " + ".join(
        ["0", *(f"int({micros_expr} > {int(boundary)}L)" for boundary in boundaries)]
    )
    staging_dir = f"{work_dir}/waiting/{uuid.uuid4().hex}"

    def write_batches(source_idx: int, rows: DataFrame) -> None:
        rows.selectExpr("*", f"{batch_expr} AS batch").write.parquet(
            f"{staging_dir}/{source_idx}", partitionBy="batch"
        )

    run_concurrently(
        history[0].sparkSession,
        (partial(write_batches, *source) for source in enumerate(history)),
    )
    return staging_dir
