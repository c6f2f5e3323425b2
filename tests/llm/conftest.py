import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, read_corpus, write_corpus


@pytest.fixture(scope="session")
def corpus(sample, tmp_path_factory):
    """Write a corpus of the sample documents and edge-case texts, with unique IDs."""
    rows = [*read_corpus(sample), *enumerate(EDGE_CASE_TEXTS, start=1_000_000)]
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows)
