"""Small test corpora. All texts are synthetic."""

import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "an ber co den el fa gor hi in jo ka lem mi nor os pu qua re sto tion un ver wy".split()

# Names that collide with the operators' output and intermediate columns.
CLASHING_NAMES = """
    kept reason secrets row_key content rank run head fingerprint cell piece size item turn offset ids
    score label term row findings risky value found text_hash _slice _turn count a.b
""".split()


def prose(seed, words=120):
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(
        word + rng.choice([""] * 8 + [",", ".", ".\n"]) for word in random_words
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two Words",
    "two words",
    "Ärger ärger İstanbul ΟΔΟΣ 漢字 \U0001f600\U0001f600 é",
    "no break em\u0085next\x1cfile\x00nul",
    "it's  they'RE  'll '' ?'s\n\n\n  x   y\n",
    "before<|endoftext|> after  <|endoftext|><|endoftext",
    "same line\nsame line\n\n\nsame line\r\n \n \n" * 9,
    "a" * 200_000,
    prose("long", 60_000),
]

# Edge-case texts, followed by a duplicate row, a duplicate ID with different text, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, prose(50)),
    (50, prose(50)),
    (50, prose(51)),
    (-7, prose(52)),
    (None, prose(52)),
    (None, prose(53)),
    (None, None),
]


def table(rows):
    records = [
        {"doc_id": i, "text": text, "n_chars": None if text is None else len(text)}
        for i, text in rows
    ]
    return pa.Table.from_pylist(records, SCHEMA)


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) pairs, with null ``lang`` and ``source``."""
    return spark.createDataFrame(table(rows)).repartition(3)


def write_corpus(output_dir, rows):
    pq.write_table(table(rows), f"{output_dir}/documents.parquet")
    return str(output_dir)


def read_corpus(source):
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{source}/documents.parquet").to_pylist()
    ]


def tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def library(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def library_ids(text):
    return library().encode(text or "", add_special_tokens=False).ids
