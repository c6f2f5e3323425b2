import random
import re
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.spelling import (
    group_spellings,
    find_one_edit_pairs,
    spelling_variants,
)
from tests.llm.corpus import CLASHING_NAMES, EDGE_CASE_ROWS, documents, read_corpus
from tests.support import assert_rows_equal


def extract_words(text):
    return [
        re.sub("[A-Z]", lambda m: m[0].lower(), word)
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def one_edit_apart(shorter, longer):
    shorter, longer = sorted([shorter, longer], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def generate_single_edits(word, alphabet):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {
        a + letter + b[skip:]
        for a, b in splits
        for letter in ["", *alphabet]
        for skip in (0, 1)
    } - {word}


def brute_force(occurrences, min_length=5, min_count=3):
    counts = {
        w: n
        for w, n in Counter(occurrences).items()
        if len(w) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbours = {
        word: generate_single_edits(word, alphabet) & counts.keys() for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 2 * counts[word]
    }
    for word, n in counts.items():
        root, form = word, preferred_forms.get(word)
        while root in preferred_forms:
            root = preferred_forms[root]
        yield {
            "word": word,
            "form": form,
            "root": root,
            "n": n,
            "n_near": len(neighbours[word]),
            "form_n": counts.get(form),
        }


def make_occurrences_df(spark, counts):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, times int")
    return counts_df.selectExpr("explode(array_repeat(word, times)) AS word")


def test_variants_match_brute_force_on_sample(spark, sample):
    rows = read_corpus(sample)
    expected = list(
        brute_force(word for _, text in rows for word in extract_words(text))
    )
    assert any(row["form"] not in (None, row["root"]) for row in expected)
    assert_rows_equal(spelling_variants(documents(spark, rows)), expected)


@pytest.mark.parametrize("block_words", [512, 16])
def test_blocking_finds_all_pairs_even_with_anagrams(spark, as_if_large, block_words):
    rng = random.Random(0)
    words = {
        "".join(rng.choices("etaoéÉ漢\U0001f600", k=rng.randint(1, 5)))
        for _ in range(700)
    }
    words |= set(map("".join, permutations("aetteo")))
    pairs_df = find_one_edit_pairs(
        spark.createDataFrame([(word, 1) for word in words], "word string, n bigint"),
        block_words,
    )
    expected = [
        pair for pair in combinations(sorted(words), 2) if one_edit_apart(*pair)
    ]
    assert sorted((row.word, row.other) for row in pairs_df.collect()) == expected


def test_grouping_breaks_ties_requires_double_frequency_and_resolves_chains(spark):
    counts = {
        "horse": 3,
        "house": 6,
        "Éorse": 6,
        "morse": 6,
        "table": 4,
        "cable": 7,
        "tabel": 3,
        "rarer": 2,
        None: 5,
    }
    counts |= {"x" * (5 + step): 3 << step for step in range(10)}
    grouped = group_spellings(make_occurrences_df(spark, counts)).collect()
    actual = {row.word: (row.form, row.root, row.n_near) for row in grouped}
    assert actual["horse"] == ("house", "house", 3)
    assert actual["table"] == (None, "table", 1) and actual["tabel"] == (
        None,
        "tabel",
        0,
    )
    assert actual["xxxxx"] == ("xxxxxx", "x" * 14, 1)
    assert len(actual) == len(counts) - 2


def test_compares_long_words_without_truncation(spark):
    long_word = "ab" * 100_000
    counts = {
        long_word: 9,
        f"{long_word}a": 3,
        f"b{long_word[1:]}": 4,
        f"ba{long_word[2:]}": 3,
    }
    actual = {
        row.word: (row.n_near, row.root == long_word)
        for row in group_spellings(make_occurrences_df(spark, counts)).collect()
    }
    assert [actual[word] for word in counts] == [
        (2, True),
        (1, True),
        (2, True),
        (1, False),
    ]


def test_handles_edge_cases_column_collisions_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, *[(1, "ÄRGER ärger Ärger×ärger")] * 3]
    docs = documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in [*CLASHING_NAMES, "word", "n", "root"]}
    )
    result = spelling_variants(docs)
    assert_rows_equal(
        result, brute_force(word for _, text in rows for word in extract_words(text))
    )
    empty_df = spelling_variants(documents(spark, []))
    assert empty_df.dtypes == result.dtypes and empty_df.isEmpty()
