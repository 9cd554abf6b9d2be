"""One local Spark session for the corpus operators' tests."""

import pytest

from tillbook.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(4)


@pytest.fixture
def docs(spark):
    """Documents from (id, text) pairs, with a column that clashes with inner names."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows],
                                     "doc_id long, text string, id string")
    return make
