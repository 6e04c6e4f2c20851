"""Corpus fixtures shared by all operator tests."""

import pytest

from tests.llm.corpus import edge_case_rows


@pytest.fixture(params=["odd", "empty"])
def rows(request) -> list[tuple]:
    """Parametrise a test over the edge-case corpus and an empty corpus."""
    return edge_case_rows() if request.param == "odd" else []
