import pytest

from tallyhouse.llm import selection
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.simhash import drop_near_duplicates
from tests.llm.corpus import prose, write_corpus

UNIQUE_ROWS = [(doc_id, prose(doc_id, 40)) for doc_id in range(2000)]
DUPLICATE_TEXT_ROWS = [(doc_id, prose("copied")) for doc_id in range(2000, 3000)]
IDENTICAL_ROWS = [(3000, prose("repeated"))] * 3 + [(None, None)] * 2


@pytest.fixture
def docs(spark, tmp_path):
    return spark.read.parquet(
        write_corpus(tmp_path, UNIQUE_ROWS + DUPLICATE_TEXT_ROWS + IDENTICAL_ROWS)
    )


def assert_deduplicated_by_text(df):
    expected = [
        *UNIQUE_ROWS,
        DUPLICATE_TEXT_ROWS[0],
        IDENTICAL_ROWS[0],
        IDENTICAL_ROWS[-1],
    ]
    actual = [(row.doc_id, row.text) for row in df.collect()]
    assert len(actual) == len(expected) and set(actual) == set(expected)


def shuffled_texts(step):
    children = (step.children().apply(index) for index in range(step.children().size()))
    is_text_shuffle = step.nodeName() == "Exchange" and step.schema().size() > 3
    records_written = (
        step.metrics().apply("shuffleRecordsWritten").value() if is_text_shuffle else 0
    )
    return records_written + sum(map(shuffled_texts, children))


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_deduplication_shuffles_few_text_rows(docs, settings, as_if_large, drop):
    settings({"spark.sql.adaptive.enabled": "false"})
    result = drop(docs)
    assert_deduplicated_by_text(result)
    assert 0 < shuffled_texts(result._jdf.queryExecution().executedPlan()) < 100


def test_saturated_bitmap_does_not_affect_result(docs, monkeypatch):
    monkeypatch.setattr(selection, "MAX_BITMAP_WORDS", 1)
    assert_deduplicated_by_text(drop_exact_duplicates(docs))
