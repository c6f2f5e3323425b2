"""Group the words of a corpus with their spelling variants using blocked Gram matrices.

A single edit changes at most two of a word's letter counts, each by one. Words at edit distance 1
therefore differ in length by at most one, and their count vectors have a squared distance of at most
two. One matrix product gives all distances between two blocks of vectors, as |x|^2 + |y|^2 - 2 dot(x, y).
The few remaining candidate pairs are then verified letter by letter.

A length block can hold millions of words, so it is subdivided by letter counts. The alphabet is split
into four letter groups, and an edit leaves at least two of them unchanged. Each pair of groups defines
a blocking key (a ``view`` in the SQL), under which words with equal counts in both groups share a block.
No matching pair is missed, and the work grows linearly with the vocabulary instead of quadratically.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.texts import VALID_TEXT_EXPR, flatten_bytes
from tallyhouse.llm.tiles import split_into_tiles, unpack_tile_pairs, tile_pairs
from tallyhouse.operators.skew import join_per_key
from tallyhouse.operators.stored import aggregate
from tallyhouse.workspace import materialize, task_count

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

BLOCK_WORDS = 512

# Blocks hold fewer words when the average word length exceeds this threshold.
_LONG_WORD_THRESHOLD = 64

# Four letter groups of similar frequency in Western languages. Other letters are assigned by code point.
_LETTER_GROUPS = ("ehcgvz", "trdfbx", "asumyk", "oinlpw")
_LETTER_GROUP_PAIRS = list(combinations(range(len(_LETTER_GROUPS)), 2))

# Candidates are verified in batches of about this many letters.
_LETTERS_PER_BATCH = 1 << 20


def spelling_variants(
    docs: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Find spelling variants in a corpus by applying ``group_spellings`` to ``extract_word_occurrences``."""
    return group_spellings(extract_word_occurrences(docs), min_length, min_count)


def extract_word_occurrences(
    docs: DataFrame, word_pattern: str = WORD_PATTERN
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each match of ``word_pattern``, lowercasing only A to Z.

    Null and empty texts have no words, and long texts are not truncated. Duplicate rows are counted
    separately, and null ids are preserved. Empty input returns no rows, and other columns are ignored.
    """
    # On pure ASCII, lower() is equivalent to translate() and much faster.
    translate_expr = f"translate(run, '{ascii_uppercase}', '{ascii_lowercase}')"
    lowercase_expr = (
        f"if(length(run) = octet_length(run), lower(run), {translate_expr})"
    )
    tokens = F.explode(
        F.regexp_extract_all(F.expr(VALID_TEXT_EXPR), F.lit(word_pattern), 0)
    )
    return docs.select("doc_id", tokens.alias("run")).selectExpr(
        "doc_id", f"{lowercase_expr} AS word"
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    - ``n`` and ``n_near``: the occurrence count and the number of qualifying words at edit distance 1;
    - ``form`` and ``form_n``: the most frequent neighbour and its count, or null unless at least twice as frequent;
    - ``root``: the canonical spelling, reached by following ``form`` links transitively.

    Ties for ``form`` are broken by code point order. Null words are dropped, empty input returns
    no rows, and other columns are ignored. ``block_words`` does not affect the result.
    """
    word_counts = aggregate(occurrences, ["word"], n="count(*)")
    # A single condition prevents predicate pushdown, so length is checked per distinct word, not per occurrence.
    words = materialize(
        word_counts.where(
            f"if(n >= {min_count}, length(word) >= {max(min_length, 1)}, false)"
        )
    )
    neighbours = find_one_edit_pairs(words, block_words).selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
    )
    neighbour_stats = aggregate(
        neighbours,
        ["word"],
        n_near="count(*)",
        best="min(struct(-near_n, near, near_n))",
    )
    word_forms = materialize(
        words.join(neighbour_stats, "word", "left").selectExpr(
            "word",
            "if(best.near_n >= 2 * n, best.near, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "if(best.near_n >= 2 * n, best.near_n, NULL) AS form_n",
        )
    )
    return word_forms.join(_resolve_roots(word_forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Return each pair of distinct words at edit distance 1 once, as (``word``, ``n``, ``other``, ``other_n``)."""
    band_expr = "explode(array(length(word), length(word) - 1)) AS band"
    # Target half-full blocks so that random variation rarely overflows one into a second tile.
    block_counts = aggregate(
        words.selectExpr(band_expr),
        ["band"],
        blocks=f"ceil(2 * count(*) / {block_words})",
    )
    repartitioned = words.repartition(task_count(words.sparkSession), "word")
    keyed_words = materialize(
        repartitioned.select(
            "word",
            "n",
            F.arrow_udf(_compute_blocking_keys, "array<int>")("word").alias("keys"),
        )
    )
    members = join_per_key(
        keyed_words.selectExpr("*", band_expr), block_counts, ["band"]
    ).selectExpr(
        "explode(transform(keys, (key, view) -> xxhash64(band, view, pmod(key, blocks)))) AS cell",
        "length(word) = band AS host",
        "struct(word, n) AS item",
        f"greatest(1, length(word) / {_LONG_WORD_THRESHOLD}) / {block_words} AS share",
        "xxhash64(word) AS turn",
    )
    output_schema = "word string, n bigint, other string, other_n bigint"
    return (
        tile_pairs(split_into_tiles(members))
        .mapInArrow(_compare_blocks, output_schema)
        .distinct()
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve ``form`` chains to their roots by pointer jumping.

    Each link at least doubles the count, so the highest count bounds the chain length.
    """
    roots = word_forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    max_chain_length = (
        word_forms.selectExpr("max(form_n) DIV min(n)").first()[0] or 1
    ).bit_length() - 1
    for _ in range(max(max_chain_length - 1, 0).bit_length()):
        ancestors = join_per_key(roots, roots.toDF("root", "further"), ["root"], "left")
        roots = materialize(
            ancestors.selectExpr("word", "coalesce(further, root) AS root")
        )
    return roots


def _flatten_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all words and their boundary offsets."""
    data, byte_offsets = flatten_bytes(words)
    code_point_offsets = np.append(0, np.cumsum(data & 0xC0 != 0x80))
    return (
        np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4"),
        code_point_offsets[byte_offsets],
    )


def _compute_blocking_keys(words: pa.Array) -> pa.Array:
    """Hash each word's letter counts for every pair of letter groups by summing per-letter hashes."""
    code_points, offsets = _flatten_code_points(words)
    group_ids = code_points % len(_LETTER_GROUPS)
    for group_id, letters in enumerate(_LETTER_GROUPS):
        group_ids[np.isin(code_points, list(letters.encode()))] = group_id
    hashes = code_points.astype(np.uint32) * np.uint32(0x9E3779B1)
    hashes = (hashes ^ hashes >> 15) * np.uint32(0x85EBCA6B)
    sums = [
        np.add.reduceat(
            hashes * np.isin(group_ids, group_pair), offsets[:-1], dtype=np.uint32
        )
        for group_pair in _LETTER_GROUP_PAIRS
    ]
    keys = np.column_stack(sums).view(np.int32).ravel()
    return pa.ListArray.from_arrays(
        np.arange(len(words) + 1) * len(_LETTER_GROUP_PAIRS), keys
    )


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, pairs = unpack_tile_pairs(batch)
        for first, second in pairs:
            block = (
                items[first]
                if first == second
                else pa.concat_arrays([items[first], items[second]])
            )
            left_idx, right_idx = _find_pairs_in_block(
                block.field("word"), first.stop - first.start
            )
            if len(left_idx):
                columns = [
                    *block.take(left_idx).flatten(),
                    *block.take(right_idx).flatten(),
                ]
                yield pa.record_batch(columns, ["word", "n", "other", "other_n"])


def _find_pairs_in_block(
    words: pa.Array, left_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of word pairs at edit distance 1, with the lexicographically smaller word first.

    The first ``left_size`` words are compared with the rest, or with each other if there are no others.
    """
    code_points, offsets = _flatten_code_points(words)
    lengths = np.diff(offsets)
    alphabet, letter_ids = np.unique(code_points, return_inverse=True)
    flat_indices = (
        np.repeat(np.arange(len(words)) * len(alphabet), lengths) + letter_ids
    )
    counts = (
        np.bincount(flat_indices, minlength=len(words) * len(alphabet))
        .reshape(len(words), -1)
        .astype(float)
    )

    squared_norms = (counts**2).sum(axis=1)
    right_start = left_size % len(words)
    squared_distances = (
        squared_norms[:left_size, None]
        + squared_norms[right_start:]
        - 2 * counts[:left_size] @ counts[right_start:].T
    )
    left_idx, right_idx = np.nonzero(squared_distances <= 2)
    candidates = np.column_stack([left_idx, right_idx + right_start])[
        left_idx < right_idx + right_start
    ]

    batches = np.array_split(
        candidates, 1 + len(candidates) * lengths.max() // _LETTERS_PER_BATCH
    )
    return np.concatenate(
        [_is_one_edit_apart(batch, code_points, offsets) for batch in batches]
    ).T


def _is_one_edit_apart(
    pairs: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the pairs at edit distance 1, with the lexicographically smaller word first.

    Two distinct words qualify if their common prefix and suffix cover all but one letter of the longer word.
    """
    starts, ends = offsets[pairs], offsets[pairs + 1]
    lengths = ends - starts
    positions = np.arange(lengths.max(initial=0) + 1)

    def find_first_mismatch(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        letters = np.where(
            positions < lengths[..., None], code_points.take(indices, mode="clip"), -1
        )
        differences = letters[:, 0] - letters[:, 1]
        mismatch_idx = (differences != 0).argmax(axis=1)
        return mismatch_idx, differences[np.arange(len(pairs)), mismatch_idx]

    (prefix_length, order), (suffix_length, _) = find_first_mismatch(
        starts[..., None] + positions
    ), find_first_mismatch(ends[..., None] - 1 - positions)
    return np.where(order[:, None] < 0, pairs, pairs[:, ::-1])[
        prefix_length + suffix_length >= lengths.max(axis=1) - 1
    ]
