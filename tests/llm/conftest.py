import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS, prose, write_corpus


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    pages = [
        (n, n and f"http://a.com/{n}", text and f"<p>{text}")
        for n, text in EDGE_CASE_DOCUMENTS
    ]
    labels = [
        (None, 0, 1),
        (4, None, None),
        (5, 1, 0),
        (5, 1, 0),
        (6, 0, 0),
        (6, 1, 1),
        (99, 0, 1),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("awkward_corpus"),
        documents=EDGE_CASE_DOCUMENTS,
        pages=pages,
        labels=labels,
        benchmark=[
            (None, prose(8, 20)),
            (1, None),
            (2, ""),
            (3, "One, two"),
            (3, "One, two"),
        ],
    )
