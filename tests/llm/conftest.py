"""Helpers shared by the tests of the training-data operators."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Build a documents table from ``(doc_id, text)`` pairs or texts."""

    def build(rows, columns="doc_id long, text string, lang string, source string, n_chars long"):
        full = []
        for k, row in enumerate(rows):
            doc_id, text = row if isinstance(row, tuple) else (k, row)
            full.append((doc_id, text, "en", "web", None if text is None else len(text)))
        return spark.createDataFrame(full, columns)

    return build
