"""Small tables for the operators on training data."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    def make(rows, columns="doc_id long, text string"):
        return spark.createDataFrame(rows, columns)

    return make
