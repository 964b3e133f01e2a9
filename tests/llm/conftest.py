import os

import pytest

# Workers import the package by name, so they need its folder.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text, lang, source) rows."""
    def build(rows, extra=""):
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string" + extra)
    return build
