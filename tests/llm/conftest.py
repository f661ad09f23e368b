import pytest
from pyspark.sql import types as T

DOCUMENT = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("size", T.StringType()),  # an extra column whose name operators use too
    ]
)
WORDS = "river stone lamp cloud paper green horse seven table north glass bread".split()


def sentence(start: int, n: int) -> str:
    return " ".join(WORDS[(start + i * (start % 5 + 1)) % len(WORDS)] + str((start * 7 + i) % 50) for i in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    """Small made-up documents with nulls, empty and long texts, ties and repeated rows."""
    rows = [(i, sentence(i, 20 + i), "en", f"s{i % 3}", "x") for i in range(40)]
    rows += [(100 + i, rows[3][1], "en", "s0", "x") for i in range(9)]
    rows += [(120, rows[3][1] + " ", None, None, None), (121, rows[5][1] + " end", "en", "s1", "x")]
    rows += [(122, None, "en", "s1", "x"), (123, "", "en", "s1", "x"), (None, "lone text", None, "s2", None)]
    rows += [(124, sentence(9, 30_000), "en", "s2", "x"), rows[7], rows[7]]
    return spark.createDataFrame(rows, DOCUMENT).repartition(4).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT)
