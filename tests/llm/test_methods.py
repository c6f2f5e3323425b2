"""Test the statistical methods against reference implementations. All names, keys and insults are synthetic."""

import base64
import math
import random
import re
import time
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from xxhash import xxh32_intdigest

from tallyhouse.llm import quality_classifier, queries, secret_scan, toxicity
from tallyhouse.llm.personal_data import DisclosureConfig, find_disclosing_terms
from tallyhouse.llm.quality_rules import QualityThresholds, judge_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_corpus
from tests.llm.test_classifiers import is_held_out, get_toxicity_scores
from tests.llm.test_personal_data import PII_PATTERNS
from tests.llm.test_quality_rules import expected_quality_metrics
from tests.llm.test_secret_scan import expected_base_report, find_novel_secrets
from tests.support import assert_rows_equal

SHORT_TEXTS = [*EDGE_CASE_TEXTS[:-2], *(prose(n, 7 * n) for n in range(12))]


def numerical_gradient(loss, point):
    steps = 1e-6 * np.eye(point.size).reshape(-1, *point.shape)
    return np.reshape(
        [(loss(point + step) - loss(point - step)) / 2e-6 for step in steps],
        point.shape,
    )


def quality_features(text, settings):
    def hash_combine(*values):
        acc = 0
        for value in values:
            acc = (acc + value) * 0x9E3779B1 % 2**32
        return acc

    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    word_hashes = [xxh32_intdigest(word.encode()) for word in [*words, ""]]
    bigram_hashes = [
        hash_combine(1) if left == right else hash_combine(left, right)
        for left, right in pairwise(word_hashes)
    ]
    code_points = list(map(ord, f" {' '.join(words)} ")) if words else []
    sizes = range(settings.char_ngrams[0], settings.char_ngrams[1] + 1)
    char_ngram_hashes = [
        hash_combine(*code_points[start : start + size])
        for size in sizes
        for start in range(len(code_points) - size + 1)
    ]
    return Counter(
        h >> 32 - settings.bucket_bits
        for h in (word_hashes + bigram_hashes) * settings.word_weight
        + char_ngram_hashes
    )


@pytest.mark.parametrize("block_words", [1, 3, 1 << 16])
@pytest.mark.parametrize("char_ngrams", [(2, 4), (1, 1), (1, 7)])
def test_quality_features_are_independent_of_block_size(
    monkeypatch, block_words, char_ngrams
):
    monkeypatch.setattr(quality_classifier, "_BLOCK_WORDS", block_words)
    settings = quality_classifier.QualityModelConfig(char_ngrams=char_ngrams)
    for text in ["a b c d e f g", *SHORT_TEXTS]:
        batches = quality_classifier._extract_features((text or "").encode(), settings)
        assert Counter(
            bucket for batch, weight in batches for bucket in batch.tolist() * weight
        ) == quality_features(text, settings)


def test_quality_score_is_softmax_of_mean_embedding(spark):
    rng = np.random.default_rng(0)
    settings = quality_classifier.QualityModelConfig(bucket_bits=10)
    model = quality_classifier.QualityModel(
        settings, rng.normal(size=(1 << 10, 8)), rng.normal(size=(8, 2))
    )

    def expected_score(text):
        mean_embedding = np.mean(
            [
                model.embeddings[bucket]
                for bucket in quality_features(text, settings).elements()
            ],
            axis=0,
        )
        negative, positive = np.exp(mean_embedding @ model.output)
        return positive / (negative + positive)

    scored = quality_classifier.score_quality(
        documents(spark, enumerate(SHORT_TEXTS)), model
    ).collect()
    assert [row.score for row in scored] == pytest.approx(
        [expected_score(row.text) for row in scored]
    )


def test_quality_gradient_matches_numerical_log_loss_gradient():
    rng = np.random.default_rng(0)
    embedding = rng.normal(size=8)
    weights = rng.normal(size=(8, 2))

    def loss(embedding, weights):
        return np.log(np.exp(embedding @ weights).sum()) - (embedding @ weights)[1]

    embedding_grad, weights_grad = quality_classifier._compute_gradients(
        embedding, weights, 1
    )
    assert embedding_grad == pytest.approx(
        numerical_gradient(lambda x: loss(x, weights), embedding), abs=1e-6
    )
    assert weights_grad == pytest.approx(
        numerical_gradient(lambda x: loss(embedding, x), weights), abs=1e-6
    )


def test_toxicity_score_is_max_over_sliding_windows(spark):
    def hash_features(word):
        prefixes = [f"{word[:size]}-" for size in range(3, min(len(word), 9))]
        return [xxh32_intdigest(feature.encode()) for feature in [word, *prefixes]]

    rng = random.Random(0)
    weights = {
        bucket: rng.random() / 9
        for word in re.findall(r"\w+", prose(11, 77))[::4]
        for bucket in hash_features(word)
    }
    model_params = (
        np.array(list(weights)),
        np.array(list(weights.values())),
        np.array(-2.0),
    )
    model = toxicity.ToxicityModel(
        toxicity.ToxicityModelConfig(window_words=10), *model_params
    )

    def expected_score(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        windows = [
            set(words[start : start + 10]) for start in range(0, len(words) + 1, 5)
        ]
        max_score = max(
            sum(
                weights.get(bucket, 0)
                for word in window
                for bucket in hash_features(word)
            )
            for window in windows
        )
        return 1 / (1 + math.exp(2 - max_score))

    assert get_toxicity_scores(spark, model, SHORT_TEXTS) == pytest.approx(
        list(map(expected_score, SHORT_TEXTS))
    )


def test_toxicity_gradient_matches_numerical_gradient_of_all_loss_terms():
    rng = np.random.default_rng(0)
    settings = toxicity.ToxicityModelConfig()
    columns = np.arange(6)
    texts, originals, counterfactuals = (
        [rng.choice(6, 4) for _ in range(n_rows)] for n_rows in (9, 5, 5)
    )
    labels = rng.integers(0, 2, 9)
    pair_weights = rng.dirichlet(np.ones(5))
    penalties = rng.random(6)

    def loss(params):
        logits = [
            params[text].sum() * (settings.dose if label else 1) + params[-1]
            for text, label in zip(texts, labels)
        ]
        squared_diffs = [
            (params[a].sum() - params[b].sum()) ** 2
            for a, b in zip(originals, counterfactuals)
        ]
        log_loss = sum(
            math.log1p(math.exp(logit)) - label * logit
            for logit, label in zip(logits, labels)
        )
        return (
            log_loss
            + settings.pairing * len(labels) * pair_weights @ squared_diffs
            + penalties @ params[:-1]
        )

    pairs = toxicity._CounterfactualPairs(
        toxicity._SparseCountMatrix(originals, columns),
        toxicity._SparseCountMatrix(counterfactuals, columns),
        pair_weights,
    )
    params = rng.normal(size=7)
    gradient = toxicity._compute_gradient(
        params,
        toxicity._SparseCountMatrix(texts, columns),
        labels,
        pairs,
        penalties,
        settings,
    )
    assert gradient == pytest.approx(numerical_gradient(loss, params), abs=1e-5)


def test_multi_megabyte_clean_text_is_flagged_only_when_abuse_is_appended(spark, large):
    labels = pq.read_table(f"{large}/labels.parquet").to_pylist()
    texts = dict(read_corpus(large))
    held_out = [row for row in labels if is_held_out(row["doc_id"])]
    clean_text = "\n".join(
        texts[row["doc_id"]]
        for row in [*held_out, *reversed(held_out)]
        if not row["toxic"]
    )
    abusive_text = next(
        texts[row["doc_id"]] for row in held_out if row["toxic"] and row["quality"]
    )
    model = toxicity.train_toxicity_model(
        queries.read_documents(spark, large),
        queries._read_training_labels(spark, large, "toxic"),
    )
    clean_score, abusive_score = get_toxicity_scores(
        spark, model, [clean_text, f"{clean_text}\n{abusive_text}"]
    )
    assert len(clean_text) > 2_000_000 and clean_score < 0.5 < abusive_score


def reference_disclosures(texts, rule):
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    texts, mentions, max_scores = set(texts), defaultdict(set), defaultdict(float)
    for text in texts:
        for match in re.finditer(PII_PATTERNS["email"][0], text):
            context = (
                *tokenize(text[: match.start()])[-rule.window :],
                *tokenize(text[match.end() :])[: rule.window],
            )
            for term in (None, *context):
                mentions[match[0], term].add((text, context))
    doc_frequency = Counter(term for text in texts for term in set(tokenize(text)))
    support = {
        pair: min(len(set(values)) for values in zip(*occurrences))
        for pair, occurrences in mentions.items()
    }
    for (entity, term), pair_support in support.items():
        if term and pair_support >= rule.min_contexts:
            prior = support[entity, None] / (len(texts) + 1)
            n_term_only = doc_frequency[term] - len(
                {text for text, _ in mentions[entity, term]}
            )
            max_scores[term] = max(
                max_scores[term],
                math.log(pair_support / (pair_support + n_term_only) / prior)
                / -math.log(prior),
            )
    return [
        {"term": term, "disclosure": score}
        for term, score in max_scores.items()
        if score >= rule.generalise_at
    ]


def test_injected_names_are_detected_despite_padding_and_duplicate_rows(spark):
    rng = random.Random(0)
    texts = [prose(n, 60) for n in range(500)]
    names = {f"name{person_id}x" for person_id in range(40)}
    for person_id in range(40):
        for doc_index in range(9):
            padding = f"{prose(rng.random(), rng.randint(0, 7))} {rng.choice(' -_') * rng.choice([0, 300, 3000])}"
            parts = [f"Name{person_id}x", padding, f"p{person_id}@example.org"][
                :: rng.choice([1, -1])
            ]
            texts.append(
                " ".join(
                    [prose(rng.random(), 12), *parts, prose(rng.random(), doc_index)]
                )
            )
        texts.append(f"Regards to name{person_id}x")
    texts.append(
        " and nine other words that lie between two letters ".join(texts[500:503])
    )
    rows = list(enumerate(texts))
    docs_df = documents(spark, rows + rng.choices(rows, k=700))
    assert {row.term for row in find_disclosing_terms(docs_df).collect()} >= names
    low_threshold_config = replace(DisclosureConfig(), generalise_at=0.2)
    assert_rows_equal(
        find_disclosing_terms(docs_df, low_threshold_config),
        reference_disclosures(texts, low_threshold_config),
    )


def plain_novel_values(text, rule=secret_scan.NoveltyConfig()):
    """Return the expected novel secrets in ``text``. Assumes whitespace-delimited tokens."""
    identifiers = "".join(
        f"_{word}_{word.title()}_{word.upper()}_-{word}-"
        for word in rule.identifier_words
    ).encode()
    compression_params = zstandard.ZstdCompressionParameters.from_level(
        19,
        source_size=1 << 10,
        dict_size=1 << 14,
        min_match=3,
        write_content_size=False,
    )
    base_spans = [
        range(*map(int, span))
        for span in re.findall(r":(\d+):(\d+)", expected_base_report(0, text)["spans"])
    ]
    secrets, window_end = [], -1
    for match in re.finditer(r"\S+", text):
        value, value_span = match[0], range(*match.span())
        if (
            match.start() <= window_end
            and len(value) >= rule.min_length
            and value_span not in base_spans
        ):
            context = f"{text[match.end() :]}\n{text[: match.start()]}".replace(
                value, ""
            )
            compression_dict = zstandard.ZstdCompressionDict(
                identifiers + context.encode(), zstandard.DICT_TYPE_RAWCONTENT
            )
            compress = zstandard.ZstdCompressor(
                dict_data=compression_dict, compression_params=compression_params
            ).compress
            compressed_size = len(compress(identifiers[:64] + value.encode())) - len(
                compress(identifiers[:64])
            )
            meets_long_threshold = (
                compressed_size >= rule.enough_bytes
                and compressed_size >= rule.min_long_ratio * len(value)
            )
            meets_word_threshold = (
                compressed_size >= rule.bytes_per_word * secret_scan._count_words(value)
            )
            if (
                meets_long_threshold or compressed_size >= rule.min_ratio * len(value)
            ) and meets_word_threshold:
                secrets = [*secrets, value]
                window_end = match.end() + rule.reach
        if value.lower() in rule.sensitive_words:
            window_end = match.end() + rule.reach
    return secrets


def test_novel_secrets_match_sequential_reference_scan(spark):
    rng = random.Random(0)

    def make_token():
        alphabet = rng.choice([ascii_letters + digits, "01", "0123456789abcdef"])
        key = "".join(rng.choices(alphabet, k=rng.randint(8, 90)))
        return rng.choice(
            [
                "Bearer",
                "cookie",
                key,
                key,
                "loadDefaultProfile2",
                prose(rng.random(), 1).strip(",.\n"),
            ]
        )

    texts = [" ".join(make_token() for _ in range(20)) for _ in range(60)]
    expected = list(map(plain_novel_values, texts))
    assert sum(map(len, expected)) > 50 and find_novel_secrets(spark, texts) == expected


def test_detects_lowercase_only_keys(spark):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(ascii_lowercase, k=size))
        for size in range(16, 48)
        for _ in range(6)
    ]
    detected = find_novel_secrets(
        spark, [f"Authorization: Bearer {key}" for key in keys]
    )
    assert sum(values == [key] for values, key in zip(detected, keys)) >= 0.95 * len(
        keys
    )


@pytest.mark.parametrize("size", [12, 14, 16])
def test_detects_short_single_case_keys(spark, size):
    rng = random.Random(size)
    keys = ["".join(rng.choices(ascii_lowercase, k=size)) for _ in range(100)]
    keys += map(str.upper, keys[:50])
    detected = find_novel_secrets(
        spark, [f"Authorization: Bearer {key}" for key in keys]
    )
    assert sum(values == [key] for values, key in zip(detected, keys)) >= 0.9 * len(
        keys
    )


def test_long_words_after_sensitive_keyword_are_not_flagged(spark):
    words = """
        straightforward acknowledgements notwithstanding strengthening psychologically breakthroughs
        Geschwindigkeit developpement responsabilidades ACCOMPLISHMENTS startswithprefix synchronizing
    """.split()
    assert find_novel_secrets(spark, [f"the key {word}" for word in words]) == [
        []
    ] * len(words)


def test_scans_megabyte_of_sensitive_keywords_and_whitespace_in_linear_time():
    start_time = time.process_time()
    assert secret_scan._Scanner(secret_scan.NoveltyConfig()).scan(
        pa.array(["key_" * 140_000 + " " * 440_000])
    ) == [[]]
    assert time.process_time() - start_time < 10


def reference_verdict(text, thresholds=QualityThresholds()):
    def compare_to_band(data):
        size = min(max(len(data), thresholds.bands[0][0]), thresholds.bands[-1][0])
        lower_band, upper_band = next(
            pair for pair in pairwise(thresholds.bands) if size <= pair[1][0]
        )
        fraction = math.log(size / lower_band[0]) / math.log(
            upper_band[0] / lower_band[0]
        )
        min_ratio, max_ratio = (
            lower_band[i] + fraction * (upper_band[i] - lower_band[i]) for i in (1, 2)
        )
        ratio = (
            len(
                zstandard.ZstdCompressor(
                    thresholds.level, write_content_size=False
                ).compress(data)
            )
            - 9
        ) / len(data)
        return (ratio > max_ratio) - (ratio < min_ratio)

    if expected_quality_metrics(0, text)["base_failed"] or compare_to_band(
        data := text.encode()
    ):
        return False
    chunk_ends = {min(start + 1024, len(data)) for start in range(0, len(data), 1024)}
    chunk_results = [
        compare_to_band(data[end - 1024 : end]) for end in chunk_ends if end >= 1024
    ]
    return max(
        chunk_results.count(-1), chunk_results.count(1)
    ) <= thresholds.max_odd_chunk_share * len(chunk_results)


def test_quality_filter_matches_reference_compression_bands(spark, corpus):
    rng, rows = random.Random(0), read_corpus(corpus)
    for n in range(200):
        repetitive_text = "\n".join(
            f"{line} item of the catalogue is unavailable" for line in range(n)
        )
        junk = rng.choice(
            [repetitive_text, base64.encodebytes(rng.randbytes(30 * n)).decode()]
        )
        rows.append((-1 - n, f"{prose(n, rng.randint(20, 1500))} {junk}"))
    expected = [
        {"doc_id": doc_id, "kept": reference_verdict(text)} for doc_id, text in rows
    ]
    assert 30 < sum(row["kept"] for row in expected[-200:]) < 170
    assert_rows_equal(
        judge_quality(documents(spark, rows)).select("doc_id", "kept"), expected
    )
