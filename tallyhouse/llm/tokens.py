"""Tokenize texts with a fragment cache, at a fraction of the cost of encoding each from scratch.

Words repeat often, so texts are split at byte pairs that are always tokenizer boundaries. Each
distinct fragment is encoded once per worker, and the cached token ids are concatenated with Arrow.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.texts import (
    BATCH_BYTES,
    to_bytes_list,
    to_binary_array,
    flatten_bytes,
    cache_per_worker,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

TOKEN_ID_DTYPE = np.dtype("<u4")

# A full fragment cache uses about 100 MB per worker.
MAX_REMEMBERED = 600_000
MAX_CACHED_FRAGMENT_BYTES = 32


@dataclass(frozen=True)
class MemoryLimits:
    """Per-worker limits on text batch size and fragment cache size. They do not affect the token ids."""

    portion_bytes: int = BATCH_BYTES
    fragments: int = MAX_REMEMBERED


# Uses about 40% less memory than the defaults, but takes about 25% longer.
LOW_MEMORY_LIMITS = MemoryLimits(portion_bytes=1 << 20, fragments=340_000)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as text, defaulting to the byte-level tokenizer in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer is a deterministic byte-level BPE that does not modify its input."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not model.get("ignore_merges")
        and set(byte_alphabet()) <= model["vocab"].keys()
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in definition["added_tokens"]
        )
    )


def byte_alphabet() -> str:
    """Return the byte-level character for each byte: Latin-1 if visible, otherwise assigned from U+0100 up."""
    substitute_chars = map(chr, range(256, 512))
    return "".join(
        c if c.isprintable() and c != " " else next(substitute_chars)
        for c in map(chr, range(256))
    )


def token_bytes(definition: dict) -> list[bytes]:
    """Return the raw bytes of each token of a byte-level tokenizer, indexed by token id."""
    char_to_byte = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
    bytes_by_id = {
        i: token.translate(char_to_byte).encode("latin-1")
        for token, i in definition["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    return [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)]


def build_word_boundary_table(definition: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs that a plain byte-level tokenizer always splits.

    Boundaries fall before whitespace, unless the previous byte could end a whitespace character, and
    between a letter and a punctuation mark. Pairs that occur in an added token are excluded. The two
    sides of a boundary tokenize independently.
    """
    whitespace_end_bytes = {
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    }
    non_whitespace_bytes = [
        byte for byte in range(0x21, 0xC0) if byte not in whitespace_end_bytes
    ]
    boundary_table = np.zeros((256, 256), bool)
    boundary_table[np.ix_(non_whitespace_bytes, list(b" \t\r\n"))] = True
    boundary_table[np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))] = (
        True
    )
    for token in definition["added_tokens"]:
        for pair in pairwise(token["content"].encode()):
            boundary_table[pair] = False
    return boundary_table


class FragmentEncoder:
    """Encodes texts by splitting them into fragments and caching each fragment's token ids.

    ``boundary_table`` marks the byte pairs to split at, and ``encode_uncached`` returns the token ids,
    as bytes, for cache misses. The cache holds up to ``limit`` fragments.
    """

    def __init__(
        self,
        boundary_table: np.ndarray,
        encode_uncached: Callable[[list[bytes]], list[bytes]],
        limit: int | None = None,
    ):
        self.cuts = boundary_table.ravel()
        self.encode_new = encode_uncached
        self.limit = limit or MAX_REMEMBERED
        self.remembered: dict[bytes, bytes] = {}

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        data, text_bounds = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_bounds] = True
        fragment_bounds = np.flatnonzero(is_boundary)

        fragments = to_binary_array(data, fragment_bounds).dictionary_encode()
        encoded = pa.array(
            self._ids_of(to_bytes_list(fragments.dictionary)), pa.large_binary()
        )
        ids, offsets = flatten_bytes(encoded.take(fragments.indices))
        ids = ids.view(TOKEN_ID_DTYPE)
        bounds = (
            offsets[np.searchsorted(fragment_bounds, text_bounds)]
            // TOKEN_ID_DTYPE.itemsize
        )
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _ids_of(self, fragments: list[bytes]) -> list[bytes]:
        ids = list(map(self.remembered.get, fragments))
        miss_indices = [i for i, cached in enumerate(ids) if cached is None]
        for i, encoded in zip(
            miss_indices, self.encode_new([fragments[i] for i in miss_indices])
        ):
            ids[i] = encoded
            if len(fragments[i]) <= MAX_CACHED_FRAGMENT_BYTES:
                self.remembered[fragments[i]] = encoded
        if len(self.remembered) > self.limit:
            # Frequent fragments are cached early, so evict the newest entries first.
            while len(self.remembered) > self.limit * 3 // 4:
                self.remembered.popitem()
        return ids


def make_library_encoder_getter(
    spark: SparkSession, tokenizer: str | None = None, limit: int | None = None
) -> Callable[[], FragmentEncoder]:
    """Return a function that tasks call to get an encoder backed by the ``tokenizers`` library.

    The token ids match ``encode(text, add_special_tokens=False)`` without truncation or padding.
    Texts are split into fragments only if the tokenizer is plain byte-level BPE.
    """
    return cache_per_worker(
        spark, _build_library_encoder, read_tokenizer(tokenizer), limit
    )


def _build_library_encoder(text: str, limit: int | None = None) -> FragmentEncoder:
    # Spark gives each task one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    definition = json.loads(text)
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(data: bytes) -> list[int]:
        return tokenizer.encode_batch_fast([data.decode()], add_special_tokens=False)[
            0
        ].ids

    if not is_plain_byte_level(definition):
        no_boundaries = np.zeros((256, 256), bool)
        return FragmentEncoder(
            no_boundaries,
            lambda texts: [
                np.array(encode(t), TOKEN_ID_DTYPE).tobytes() for t in texts
            ],
            limit,
        )

    boundary_table = build_word_boundary_table(definition)
    token_lengths = np.array([len(token) for token in token_bytes(definition)])

    def encode_uncached(fragments: list[bytes]) -> list[bytes]:
        """Encode fragments, concatenating those the tokenizer will split again, since call overhead dominates."""
        data, bounds = flatten_bytes(pa.array(fragments, pa.large_binary()))
        inner_bounds = bounds[1:-1]
        is_batch_start = ~boundary_table[data[inner_bounds - 1], data[inner_bounds]]
        is_batch_start[::256] = True
        batches = to_bytes_list(
            to_binary_array(
                data, np.concatenate([[0], inner_bounds[is_batch_start], bounds[-1:]])
            )
        )
        ids = np.fromiter(chain.from_iterable(map(encode, batches)), TOKEN_ID_DTYPE)
        return to_bytes_list(
            to_binary_array(
                ids, np.searchsorted(np.cumsum(token_lengths[ids]), bounds, "right")
            )
        )

    return FragmentEncoder(boundary_table, encode_uncached, limit)
