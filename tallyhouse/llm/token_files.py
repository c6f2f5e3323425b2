"""Store a tokenized corpus in files that support random access to any token.

    <folder>/tokens/<range>-<attempt>.dac    concatenated shards, in ascending doc_id order
    <folder>/index/*.parquet                 one row per shard, with its file and corpus offsets

A shard is a sequence of little-endian arrays, each padded to 8 bytes: the magic bytes; the document,
null id and level counts; the level widths; the document ids; the documents' token offsets; and the
chunks, bitmap and rank directory of each code level.

Only files listed in the index belong to the corpus. Spark commits the index, and every task attempt
writes to a unique file name, so failed or retried tasks cannot corrupt the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import addressable_codes as codes
from tallyhouse.llm.texts import (
    VALID_TEXT_EXPR,
    to_binary_array,
    slice_by_size,
    slice_text_batches,
)
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE, make_library_encoder_getter
from tallyhouse.sources.filesystem import Location, resolve_arrow_path
from tallyhouse.workspace import materialize, task_count

MAGIC = b"TOKDAC01"

# A shard is flushed once it reaches this many tokens, which bounds the memory of the task that builds it.
SHARD_TOKENS = 4 << 20
READ_TOKENS = 1 << 20

INDEX_SCHEMA = "file string, offset bigint, bytes bigint, start bigint, tokens bigint, documents bigint"


class Shard(NamedTuple):
    """The encoded tokens of consecutive documents. Local files are memory-mapped, so data is read on demand."""

    doc_ids: pa.Array
    bounds: np.ndarray
    levels: list[codes.Level]

    @classmethod
    def of(
        cls,
        doc_ids: list[int | None],
        sizes: list[int],
        ids: np.ndarray,
        widths: Sequence[int],
    ) -> Shard:
        return cls(
            pa.array(doc_ids, pa.int64()),
            np.cumsum([0, *sizes]),
            codes.encode(ids, widths),
        )

    def write(self, file: pa.NativeFile) -> None:
        counts = np.array(
            [len(self.doc_ids), self.doc_ids.null_count, len(self.levels)], "<i8"
        )
        widths = np.array([level.width for level in self.levels], "u1")
        arrays = [
            counts,
            widths,
            self.doc_ids.drop_null().to_numpy().astype("<i8"),
            self.bounds.astype("<i8"),
        ]
        file.write(MAGIC)
        for array in arrays + [array for level in self.levels for array in level[1:]]:
            file.write(array.tobytes() + bytes(-array.nbytes % 8))

    @classmethod
    def open(cls, location: str, offset: int = 0) -> Shard:
        filesystem, path = resolve_arrow_path(location, mapped=True)
        with filesystem.open_input_file(path) as file:
            file.seek(offset)
            if file.read(len(MAGIC)) != MAGIC:
                raise ValueError(f"{location} has no token shard at byte {offset}")

            def read_array(dtype: str, count: int) -> np.ndarray:
                num_bytes = count * np.dtype(dtype).itemsize
                return np.frombuffer(
                    file.read_buffer(num_bytes + -num_bytes % 8), dtype, count
                )

            num_docs, num_null_ids, num_levels = read_array("<i8", 3).tolist()
            widths = read_array("u1", num_levels).tolist()
            non_null_ids = pa.array(read_array("<i8", num_docs - num_null_ids))
            bounds = read_array("<i8", num_docs + 1)
            levels = codes.read_levels(read_array, widths, int(bounds[-1]))
        return cls(
            pa.concat_arrays([pa.nulls(num_null_ids, pa.int64()), non_null_ids]),
            bounds,
            levels,
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    widths: Sequence[int] = codes.WIDTHS,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Write each text's token ids, followed by ``end_id``, and return the shard index.

    ``folder`` must be shared by the executors and must not already contain a corpus.

    Null and empty texts produce only ``end_id``. A text is never split across shards. Null document
    ids sort first, ties are broken by a hash of the text, and duplicate rows are all written. Empty
    input produces an empty index. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = str(Location(spark, folder))
    if Location(spark, f"{folder}/index").exists():
        raise FileExistsError(f"{folder} holds a tokenized corpus already")
    Location(spark, f"{folder}/tokens").make_folder()
    get_encoder = make_library_encoder_getter(spark, tokenizer)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        doc_ids, sizes, ids = [], [], []
        for batch in batches:
            for row_slice in slice_text_batches(batch["text"]):
                encoded, bounds = get_encoder().encode(batch["text"][row_slice], end_id)
                doc_ids += batch["doc_id"][row_slice].to_pylist()
                sizes += np.diff(bounds).tolist()
                ids.append(encoded)
                if sum(map(len, ids)) >= shard_tokens:
                    yield Shard.of(doc_ids, sizes, np.concatenate(ids), widths)
                    doc_ids, sizes, ids = [], [], []
        if ids:
            yield Shard.of(doc_ids, sizes, np.concatenate(ids), widths)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        index_rows = []
        file_name = f"tokens/{partition_id:06d}-{uuid.uuid4().hex[:12]}.dac"
        filesystem, path = resolve_arrow_path(f"{folder}/{file_name}")
        with filesystem.open_output_stream(path, compression=None) as file:
            for shard in build_shards(batches):
                offset, num_tokens = file.tell(), int(shard.bounds[-1])
                shard.write(file)
                shard_location = {
                    "part": partition_id,
                    "file": file_name,
                    "offset": offset,
                    "bytes": file.tell() - offset,
                }
                index_rows.append(
                    shard_location
                    | {
                        "start": start,
                        "tokens": num_tokens,
                        "documents": len(shard.doc_ids),
                    }
                )
                start += num_tokens
        if index_rows:
            yield pa.RecordBatch.from_pylist(index_rows)

    shards_df = materialize(
        docs.selectExpr("bigint(doc_id) AS doc_id", f"{VALID_TEXT_EXPR} AS text")
        .repartitionByRange(task_count(spark), "doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(write_partition, f"part bigint, {INDEX_SCHEMA}")
    )
    # Collect and broadcast only one total per partition, regardless of the number of shards.
    partition_totals = sorted(shards_df.groupBy("part").sum("tokens").collect())
    starts = np.cumsum([0, *(num_tokens for _, num_tokens in partition_totals)])[:-1]
    partition_offsets = pa.table(
        {
            "part": pa.array(
                [partition_id for partition_id, _ in partition_totals], pa.int64()
            ),
            "before": starts,
        }
    )
    index_df = shards_df.join(
        F.broadcast(spark.createDataFrame(partition_offsets)), "part"
    )
    index_df.withColumn("start", F.expr("before + start")).drop(
        "part", "before"
    ).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its corpus offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    folder = str(Location(spark, folder))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            shard = Shard.open(f"{folder}/{entry['file']}", entry["offset"])
            for row_slice in slice_by_size(np.diff(shard.bounds), READ_TOKENS):
                bounds = shard.bounds[row_slice.start : row_slice.stop + 1]
                ids = codes.decode_id_range(
                    shard.levels, int(bounds[0]), int(bounds[-1])
                ).astype(TOKEN_ID_DTYPE, copy=False)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[row_slice],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_array(ids, bounds - bounds[0]).cast(
                            pa.binary()
                        ),
                    }
                )

    index_df = spark.read.parquet(f"{folder}/index").repartition(
        task_count(spark), "start"
    )
    return index_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_tokens_at(positions_df: DataFrame, folder: str) -> DataFrame:
    """Return the ``token`` at each distinct corpus ``position``. Out-of-range positions are dropped."""
    spark = positions_df.sparkSession
    folder = str(Location(spark, folder))
    range_bins_expr = f"explode(sequence(start DIV {READ_TOKENS}, (start + tokens - 1) DIV {READ_TOKENS})) AS stretch"
    index_df = spark.read.parquet(f"{folder}/index").selectExpr("*", range_bins_expr)
    requests_df = (
        positions_df.selectExpr(
            "bigint(position) AS position", f"position DIV {READ_TOKENS} AS stretch"
        )
        .join(index_df, "stretch")
        .where("position >= start AND position < start + tokens")
        .groupBy("file", "offset", "start", "stretch")
        .agg(F.collect_set("position").alias("positions"))
    )

    def look_up_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry, positions in zip(
                batch.drop_columns("positions").to_pylist(), batch["positions"]
            ):
                levels = Shard.open(f"{folder}/{entry['file']}", entry["offset"]).levels
                tokens = codes.decode_ids_at(
                    levels, positions.values.to_numpy() - entry["start"]
                )
                yield pa.record_batch(
                    {"position": positions.values, "token": tokens.astype(np.int64)}
                )

    return requests_df.mapInArrow(look_up_tokens, "position bigint, token bigint")
