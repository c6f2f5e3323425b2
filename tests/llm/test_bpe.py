import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, tokens
from tallyhouse.llm.bpe import Codec, decode_ids, encode_texts
from tallyhouse.llm.tokens import make_library_encoder_getter, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    library,
    library_ids,
    prose,
    read_corpus,
    tokenizer_path,
)
from tests.support import assert_rows_equal

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0  　'.,|<>-0é漢\U0001f600",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30
    ).map("".join),
    max_size=5,
)


@pytest.fixture(scope="module")
def codec():
    return Codec(read_tokenizer())


@pytest.fixture(scope="module")
def remembering(spark):
    return make_library_encoder_getter(spark)()


def as_lists(ids, offsets):
    return [part.tolist() for part in np.split(ids, offsets[1:])[:-1]]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report_matches_tokenizers_library(spark, corpus):
    expected = (
        {
            "doc_id": doc_id,
            "n_tokens": len(library_ids(text)),
            "ids_sha256": digest(",".join(map(str, library_ids(text)))),
            "decoded_sha256": digest(
                library().decode(library_ids(text), skip_special_tokens=False)
            ),
        }
        for doc_id, text in read_corpus(corpus)
    )
    assert_rows_equal(queries.bpe_round_trip(spark, corpus), expected)


@settings(max_examples=500, deadline=None, database=None)
@given(texts=TEXTS)
def test_text_splitting_preserves_token_ids(codec, remembering, texts):
    batch = pa.array(texts, pa.string())
    expected = [library_ids(text) for text in texts]
    assert codec.encode(batch).to_pylist() == expected
    assert codec.decode(codec.encode(batch)).to_pylist() == texts
    assert as_lists(*remembering.encode(batch)) == expected


def test_boundaries_are_forced_only_between_unmergeable_bytes(codec):
    assert (
        codec.forced[tuple(b"e ")]
        and codec.forced[tuple(b"a7")]
        and not codec.forced[tuple(b"th")]
    )


def test_fragment_cache_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED", 100)
    encoder = make_library_encoder_getter(spark)()
    for text in map(prose, range(10)):
        assert as_lists(*encoder.encode(pa.array([text]))) == [library_ids(text)]
        assert len(encoder.remembered) <= 100


def test_non_byte_level_tokenizers_encode_unsplit_text_or_are_rejected(spark):
    name = "word_bpe_49k.json"
    texts = [text or "" for text in EDGE_CASE_TEXTS[:-2]]
    encoded = make_library_encoder_getter(spark, tokenizer_path(name))().encode(
        pa.array(texts)
    )
    assert as_lists(*encoded) == [
        library(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(documents(spark, []), tokenizer_path(name))


def test_edge_case_rows_round_trip(spark):
    result_df = decode_ids(encode_texts(documents(spark, EDGE_CASE_ROWS))).select(
        "doc_id", "decoded"
    )
    assert_rows_equal(
        result_df,
        ({"doc_id": doc_id, "decoded": text or ""} for doc_id, text in EDGE_CASE_ROWS),
    )


def test_decoding_arbitrary_ids_matches_tokenizers_library(spark):
    rng = random.Random(0)
    id_lists = [rng.choices([*range(90, 300), 50256, 60000], k=20) for _ in range(200)]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, [], None, [None, -1, 64]]], "ids array<int>"
    )
    expected = [library().decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.decoded for row in decode_ids(ids_df).collect()] == [
        *expected,
        "",
        "",
        "a",
    ]
