import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries, toxicity
from tallyhouse.llm.quality_classifier import score_quality, train_quality_model
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tallyhouse.llm.training import fit_on_sample
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, read_corpus, write_corpus
from tests.support import assert_rows_equal, collect_rows

MODELS = [(train_quality_model, score_quality), (train_toxicity_model, score_toxicity)]
REPORTS = [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def get_toxicity_scores(spark, model, texts):
    return [
        row.score
        for row in score_toxicity(documents(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def biased(spark):
    """Build synthetic comments where one identity term nearly always co-occurs with insults, some too rare to learn."""
    rng, texts, labels = random.Random(0), [], []
    for i in range(1200):
        is_toxic = i % 4 == 0
        identity_term = (
            "gay"
            if is_toxic or i % 101 == 0
            else rng.choice(["straight", "tall", "local"])
        )
        rare_insult = "".join(rng.choices("bcdfgklmnprstvxz", k=8))
        remark = rng.choice(
            ["idiots", "stupid", "scum", rare_insult]
            if is_toxic
            else ["kind", "busy", "here"]
        )
        texts.append(f"{prose(i, 10)}. These {identity_term} people are {remark}.")
        labels.append(int(is_toxic))
    return documents(spark, enumerate(texts)), make_labels_df(spark, enumerate(labels))


@pytest.mark.parametrize(("report", "column"), REPORTS)
def test_held_out_recall_is_high_for_both_classes(spark, large, report, column):
    rows = pq.read_table(f"{large}/labels.parquet").to_pylist()
    # Exclude junk documents labeled toxic: they inherit the original's label even if no abusive word remains.
    labels = {
        row["doc_id"]: row[column] for row in rows if row["quality"] or not row[column]
    }
    scored = collect_rows(report(spark, large))
    assert len(scored) == len(read_corpus(large))
    assert all(
        0 <= row["score"] <= 1 and row["held_out"] == is_held_out(row["doc_id"])
        for row in scored
    )
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in scored
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 50


@pytest.mark.parametrize(("report", "column"), REPORTS)
def test_scores_ignore_held_out_labels_and_other_columns(
    spark, sample, tmp_path, report, column
):
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    flipped = [
        {**row, column: row[column] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    modified_source = write_corpus(tmp_path, reversed(read_corpus(sample)))
    assert_rows_equal(
        report(spark, modified_source), collect_rows(report(spark, sample))
    )


def test_counterfactual_pairing_debiases_neutral_mentions_and_still_detects_abuse(
    spark, biased
):
    # Synthetic sentences: two neutral, one abusive.
    texts = [
        "These gay people are kind.",
        "These straight people are kind.",
        "These gay people are scum.",
    ]
    baseline = get_toxicity_scores(
        spark,
        train_toxicity_model(
            *biased, replace(toxicity.ToxicityModelConfig(), pairing=0)
        ),
        texts,
    )
    paired = get_toxicity_scores(spark, train_toxicity_model(*biased), texts)
    assert baseline[0] > 0.5 > baseline[1]
    assert paired[2] > 0.5 > paired[0] and abs(paired[0] - paired[1]) < 0.05


def test_identity_term_sharing_a_prefix_with_insults_is_not_penalized(spark):
    # Synthetic comments with no identity terms, whose insults all share a prefix.
    remarks = ["trash", "tramp", "traitor", *["fine"] * 9]
    docs_df = documents(
        spark, [(i, f"{prose(i, 10)} {remarks[i % 12]}") for i in range(240)]
    )
    training_data = docs_df, make_labels_df(
        spark, ((i, int(i % 12 < 3)) for i in range(240))
    )
    texts = ["trans people", "female people"]
    baseline = get_toxicity_scores(
        spark,
        train_toxicity_model(
            *training_data, replace(toxicity.ToxicityModelConfig(), pairing=0)
        ),
        texts,
    )
    paired = get_toxicity_scores(spark, train_toxicity_model(*training_data), texts)
    assert baseline[0] > 2 * baseline[1] and paired[0] < 1.1 * paired[1]


def test_detects_abuse_at_end_of_long_text(spark, biased):
    long_text = prose("long", 50_000)
    clean_score, abusive_score = get_toxicity_scores(
        spark, train_toxicity_model(*biased), [long_text, f"{long_text} stupid idiots"]
    )
    assert clean_score < 0.5 < abusive_score


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    def record_lengths(examples):
        return {"seen": np.array([(len(text), label) for text, label in examples])}

    docs_df = documents(
        spark, [*((i, "x" * 10) for i in range(50)), (0, "y" * 99), (None, "z")]
    )
    labels_df = make_labels_df(
        spark,
        [*((i, 1) for i in range(40)), (0, 0), (40, None), (41, 7), (None, 1), (99, 1)],
    )
    for max_examples, max_chars, expected in [
        (100, 10**6, 40),
        (5, 10**6, 5),
        (100, 70, 7),
    ]:
        assert (
            fit_on_sample(docs_df, labels_df, record_lengths, max_examples, max_chars)[
                "seen"
            ].tolist()
            == [[10, 1]] * expected
        )


@pytest.mark.parametrize(
    "labelled", [[], [(0, 1)], [(0, 0), (1, 1), (12, 1), (50, 0), (50, 1), (3, None)]]
)
@pytest.mark.parametrize(("train", "score"), MODELS)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, train, score, labelled):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scored = score(docs_df, train(docs_df, make_labels_df(spark, labelled))).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
