import pytest

from cohortmetrics.llm.storage import send_library


@pytest.fixture(autouse=True)
def library_on_executors(spark):
    send_library(spark)


# Made up for the tests: empty, null, odd and repeated texts.
WORDS = [f"w{i}x" for i in range(60)]


@pytest.fixture
def odd_texts():
    long = " ".join(WORDS)
    return [None, "", " \n\t ", "A", "née à Paris 😀", long, long, long.replace("w30x", "other"), "ab " * 400, long.upper(), "x" * 700]


@pytest.fixture
def odd_docs(spark, odd_texts):
    return spark.createDataFrame([(i, t, None, "site") for i, t in enumerate(odd_texts)],
                                 "doc_id bigint, text string, lang string, source string").repartition(3)
