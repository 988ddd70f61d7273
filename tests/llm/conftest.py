"""Small document tables that every text operator is tried on."""

from __future__ import annotations

import pytest

from odd_texts import ODD


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, a repeated text, a null id, and columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1.5) for i, t in enumerate(ODD)] + [(100, "a", "y", None), (None, "left over", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")
