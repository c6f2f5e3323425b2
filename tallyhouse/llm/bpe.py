"""Byte-pair encoding (BPE) that splits text at forced boundaries, and the matching decoder.

A merge always yields a vocabulary token, so two bytes that are never adjacent in any token can
never be merged. They form a forced boundary where the text can safely be split. Fragments are
encoded independently, each distinct one only once per worker, and their ids are concatenated.

Forced boundaries that are also word boundaries are applied first, on whole batches. The others
would change the input to the pre-tokenizer regex, so they are applied after pre-tokenization.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.texts import (
    to_bytes_list,
    to_binary_array,
    flatten_bytes,
    map_texts,
    cache_per_worker,
    slice_by_size,
)
from tallyhouse.llm.tokens import (
    TOKEN_ID_DTYPE,
    FragmentEncoder,
    byte_alphabet,
    is_plain_byte_level,
    read_tokenizer,
    token_bytes,
    build_word_boundary_table,
)


def encode_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add token ``ids``, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    ``tokenizer`` is the path to a byte-level BPE file. An added token that appears literally in a
    text is encoded as its own id. Merges of equal rank are applied left to right.

    Null and empty texts have no ids, and long texts are never truncated. Rows are encoded independently:
    duplicates get equal ids, and empty input returns no rows. Other columns are preserved; ``ids`` is overwritten.
    """
    get_codec = _make_codec_getter(docs.sparkSession, tokenizer)
    return docs.withColumn(
        "ids", map_texts(lambda texts: get_codec().encode(texts), "array<int>")
    )


def decode_ids(rows: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    get_codec = _make_codec_getter(rows.sparkSession, tokenizer)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for batch_slice in slice_by_size(id_lists.value_lengths().to_numpy()):
                yield get_codec().decode(id_lists[batch_slice])

    return rows.withColumn(
        "decoded", F.arrow_udf(decode, "string")(F.expr("coalesce(ids, array())"))
    )


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one pass, to round-trip test a tokenizer on a corpus."""
    get_codec = _make_codec_getter(docs.sparkSession, tokenizer)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_codec().decode(ids)], ["ids", "decoded"]
        )

    result = map_texts(round_trip, "ids array<int>, decoded string")
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def _make_codec_getter(
    spark: SparkSession, tokenizer: str | None
) -> Callable[[], Codec]:
    tokenizer_json = read_tokenizer(tokenizer)
    if not is_plain_byte_level(json.loads(tokenizer_json)):
        raise ValueError(
            "only plain byte-level BPE tokenizers can be cut at forced boundaries"
        )
    return cache_per_worker(spark, Codec, tokenizer_json)


class Codec:
    """BPE encoder and decoder, built on each worker from the contents of a tokenizer JSON file."""

    def __init__(self, text: str):
        config = json.loads(text)
        vocabulary = config["model"]["vocab"]
        bytes_by_id = token_bytes(config)
        self.spellings = pa.array([*bytes_by_id, b""], pa.large_binary())
        self.byte_ids = np.array([vocabulary[char] for char in byte_alphabet()])
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self.merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(merges)
        }
        self.added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            b"(%b)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )
        self.splitter = ByteLevel(add_prefix_space=False)

        self.forced = np.ones((256, 256), bool)
        for pair in {pair for token in bytes_by_id for pair in pairwise(token)}:
            self.forced[pair] = False
        self.encoder = FragmentEncoder(
            self.forced & build_word_boundary_table(config), self._encode_words
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = self.encoder.encode(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
        unknown_id = len(self.spellings) - 1
        data, offsets = flatten_bytes(
            self.spellings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        list_offsets = id_lists.offsets.to_numpy()
        texts = to_bytes_list(
            to_binary_array(data, offsets[list_offsets - list_offsets[0]])
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Split words at pre-tokenizer and forced boundaries, then apply BPE merges to each fragment."""
        data, word_offsets = flatten_bytes(pa.array(words, pa.large_binary()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.forced[data[:-1], data[1:]]
        is_boundary[
            np.cumsum(
                [size for word in words for size in self._piece_sizes(word)],
                dtype=np.int64,
            )
        ] = True
        boundaries = np.flatnonzero(is_boundary)

        text = data.tobytes()
        symbols = self.byte_ids[data].tolist()
        ids = []
        id_offsets = [0]
        for start, stop in pairwise(boundaries.tolist()):
            added_id = self.added.get(text[start:stop])
            ids += self._merge(symbols[start:stop]) if added_id is None else [added_id]
            id_offsets.append(len(ids))
        return to_bytes_list(
            to_binary_array(
                np.array(ids, TOKEN_ID_DTYPE),
                np.array(id_offsets)[np.searchsorted(boundaries, word_offsets)],
            )
        )

    def _piece_sizes(self, word: bytes) -> Iterator[int]:
        for part in self.added_pattern.split(word):
            if part in self.added or part.removeprefix(b" ").isalpha():
                yield len(part)
            else:
                yield from (
                    len(piece)
                    for piece, _ in self.splitter.pre_tokenize_str(part.decode())
                )

    def _merge(self, symbols: list[int | None]) -> list[int]:
        """Apply merges in rank order. A heap keeps the runtime near linear, even for very long fragments."""
        merges, size = self.merges, len(symbols)
        heap = [
            (merges[pair], pos)
            for pos, pair in enumerate(pairwise(symbols))
            if pair in merges
        ]
        heapq.heapify(heap)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        symbols.append(None)
        while heap:
            merge, pos = heapq.heappop(heap)
            successor = next_pos[pos]
            if merges.get((symbols[pos], symbols[successor])) is merge:
                symbols[pos], symbols[successor] = merge[1], None
                left, right = prev_pos[pos], next_pos[successor]
                next_pos[pos], prev_pos[right] = right, pos
                if merge := merges.get((symbols[left], symbols[pos])):
                    heapq.heappush(heap, (merge, left))
                if merge := merges.get((symbols[pos], symbols[right])):
                    heapq.heappush(heap, (merge, pos))
        return [symbol for symbol in symbols if symbol is not None]
