"""The stages from raw documents to packed sequences, on tables made up for the test."""

import pytest

import corpus_pipeline
from tests.llm.conftest import sentence
from tests.llm.test_models_chat_and_packing import labelled

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Good and bad, toxic, copied and leaked texts, some with null or repeated ids."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts, labels = labelled(spark, 0, 500)
    rows = [(row.doc_id, row.text, "en", "a", len(row.text)) for row in texts.collect()]
    copy, passage = sentence(9001, 80), sentence(9002, 30)
    new = [(None, copy), (None, copy), (7000, copy), (7000, copy), (7000, sentence(9003, 70)), (7001, sentence(9004, 40) + " " + passage), (7002, None), (7003, "")]
    rows += [(number, text, None, None, None) for number, text in new]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, copy, new[4][1], passage


def test_one_row_stays_of_each_group_of_copies(spark, store):
    folder, copy, unique, _ = store
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_copies(spark, documents, folder)
    assert kept.columns == documents.columns
    texts = [row.text for row in kept.collect()]
    assert texts.count(copy) == 1 and texts.count(unique) == 1
    assert texts.count(None) + texts.count("") == 1


def test_all_stages(spark, store):
    folder, _, unique, passage = store
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == COLUMNS
        kept.append([row.text or "" for row in docs.collect()])
    assert not any("blockhead" in text for text in kept[0]) and unique in kept[3]
    assert sum("#$" in text for text in kept[1]) <= 0.05 * len(kept[1])
    assert any(passage in text for text in kept[2]) and not any(passage in text for text in kept[3])
    packed = corpus_pipeline.run(spark, folder)
    assert packed.where("start = 0").count() == len(kept[3])


def test_empty_tables(spark, store, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{store[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
