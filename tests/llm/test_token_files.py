import shutil
import zlib

import numpy as np
import pytest

from tallyhouse.llm import addressable_codes as codes
from tallyhouse.llm import queries
from tallyhouse.llm.token_files import (
    Shard,
    read_token_files,
    read_tokens_at,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, library_ids, prose, read_corpus
from tests.support import assert_rows_equal


@pytest.mark.parametrize("widths", [codes.WIDTHS, (8, 8, 8, 8), (1, 1, 2, 4, 8, 8, 8)])
@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
def test_encoded_ids_support_random_access(widths, size):
    rng = np.random.default_rng(size)
    ids = (rng.integers(0, 2**32, size) >> rng.integers(0, 33, size)).astype(np.uint32)
    levels = codes.encode(ids, widths)
    positions = rng.permutation(size)
    assert np.array_equal(codes.decode_ids_at(levels, positions), ids[positions])
    for start, stop in [
        (0, size),
        *np.sort(rng.integers(0, size + 1, (20, 2))).tolist(),
    ]:
        assert np.array_equal(
            codes.decode_id_range(levels, start, stop), ids[start:stop]
        )


def test_rejects_ids_exceeding_total_bit_width():
    with pytest.raises(ValueError, match="cannot hold"):
        codes.encode(np.array([4096], np.uint32), (8, 4))


def test_report_matches_reference_tokenizer(spark, corpus):
    expected, start = [], 0
    for doc_id, text in sorted(read_corpus(corpus)):
        ids = np.array([*library_ids(text), 0], "<u4")
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": zlib.crc32(ids),
            }
        )
        start += len(ids)
    assert_rows_equal(queries.token_files(spark, corpus), expected)


def test_edge_case_rows_are_written_in_order_and_support_random_access(spark, tmp_path):
    output_dir = str(tmp_path / "with space")
    index = write_token_files(
        documents(spark, EDGE_CASE_ROWS), output_dir, end_id=50256
    ).collect()
    # Simulate an orphan file left by a task that failed after writing.
    shutil.copy(f"{output_dir}/{index[0].file}", f"{output_dir}/tokens/000000-lost.dac")

    actual = read_token_files(spark, output_dir).sort("start").collect()
    assert [row.doc_id for row in actual] == [None] * 3 + sorted(
        i for i, _ in EDGE_CASE_ROWS if i is not None
    )
    assert_rows_equal(
        [{"doc_id": row.doc_id, "ids": bytes(row.ids)} for row in actual],
        (
            {"doc_id": i, "ids": np.array([*library_ids(text), 50256], "<u4").tobytes()}
            for i, text in EDGE_CASE_ROWS
        ),
    )
    tokens = np.frombuffer(b"".join(row.ids for row in actual), "<u4")
    positions_df = spark.range(-5, len(tokens) + 500, 5).toDF("position")
    assert dict(read_tokens_at(positions_df, output_dir).collect()) == {
        p: tokens[p] for p in range(0, len(tokens), 5)
    }


def test_splits_large_partition_into_compressed_shards(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr("tallyhouse.llm.token_files.task_count", lambda _: 2)
    settings({"spark.sql.execution.arrow.maxBytesPerBatch": "100000"})
    docs = documents(spark, [(i, prose(i, 3000)) for i in range(40)])
    index = (
        write_token_files(docs, str(tmp_path), shard_tokens=1000)
        .sort("start")
        .collect()
    )
    assert len(index) > 4 and len({row.file for row in index}) == 2
    assert [row.start for row in index] == np.cumsum(
        [0, *(row.tokens for row in index)]
    )[:-1].tolist()
    shards = [Shard.open(f"{tmp_path}/{row.file}", row.offset) for row in index]
    assert [i for shard in shards for i in shard.doc_ids.to_pylist()] == list(range(40))
    assert sum(row.bytes for row in index) < 2 * sum(row.tokens for row in index)
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path))
