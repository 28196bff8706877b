"""Fixture that loads the sample corpus from TEST_DATA_DIR."""

import os

import duckdb
import pytest


class Corpus:
    def __init__(self, folder):
        self.folder = folder
        self._database = duckdb.connect()
        for table in ("documents", "labels", "pages", "embeddings", "conversations"):
            self._database.read_parquet(f"{folder}/{table}.parquet").create_view(table)

    def sql(self, query):
        return self._database.sql(query).fetchall()

    def texts(self):
        return dict(self.sql("SELECT doc_id, coalesce(text, '') FROM documents"))


@pytest.fixture(scope="session")
def corpus(pytestconfig):
    return Corpus(
        os.path.join(
            os.environ["TEST_DATA_DIR"], pytestconfig.getoption("scale", "sf0.01")
        )
    )
