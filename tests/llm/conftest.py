import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: null, empty and long texts, repeated rows, a null id and source, columns with clashing names."""
    rows = [
        (1, None, None, "x"), (2, "", "b", "x"), (3, " \n\t ", "b", "x"), (4, "one", "a", "x"), (4, "one", "a", "x"),
        (5, "The cat sat on the mat and looked at the dog for a while. " * 400, "a", "x"),
        (6, "naïve café 漢字 😀 and more words here", None, "x"), (None, "no id here at all", "c", "x"),
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string")


@pytest.fixture(scope="session")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id bigint, quality bigint, toxic bigint")


@pytest.fixture(scope="session")
def tables(data_dir):
    return str(data_dir / "sf0.01")
