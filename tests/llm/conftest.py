import random

import pytest
from pyspark.sql import types as T

WORDS = {"en": "the of and in to river stone window light paper garden".split(), "fr": "le la des une dans rivière pierre fenêtre lumière".split()}
SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()), T.StructField("start", T.StringType()), T.StructField("run", T.StringType())])


def sentence(seed: int, size: int, lang: str = "en") -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS[lang]) for _ in range(size))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Texts made up for the tests: ordinary, missing, empty, without letters, repeated and very long ones."""
    rows = [(i, sentence(i, 40 + i, "fr" if i % 3 == 0 else "en"), "fr" if i % 3 == 0 else "en") for i in range(60)]
    rows += [(100, None, "en"), (101, "", None), (102, " \n\t ", "fr"), (103, "12 %% ## 34", "en"), (104, sentence(1, 41), "en"), (104, sentence(1, 41), "en")]
    rows += [(105, sentence(7, 30_000), "en"), (None, sentence(8, 50), None), (106, "ẞtraße \u0001 日本語 𝒳 \\ <|end|>", None)]
    return [(*row, "clash", "clash") for row in rows]


@pytest.fixture(scope="session")
def documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
