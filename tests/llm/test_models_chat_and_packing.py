"""Learned scores on held-out texts, and exact round trips of chats and packed sequences."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telemetry_spark.llm import chat_format, packing, quality_model, toxicity
from tests.llm.conftest import sentence

# rude words and symbol noise are made up for the tests
RUDE = ["blockhead", "nitwit", "dunce"]


def labelled(spark, first, size):
    rows = []
    for i in range(first, first + size):
        words = sentence(i, 60).split()
        toxic, good = i % 4 == 0, i % 5 != 0
        if toxic:
            words[10 : 10 + i % 3 + 1] = RUDE[: i % 3 + 1]
        rows.append((i, " ".join(words if good else [w + "#$" for w in words]), int(good), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return frame.select("doc_id", "text"), frame.select("doc_id", "quality", "toxic")


def test_toxic_texts_that_the_model_has_not_seen(spark, documents, nothing):
    texts, labels = labelled(spark, 0, 400)
    model = toxicity.fit(texts, labels)
    new, truth = labelled(spark, 1000, 200)
    found = toxicity.score(new, model).join(truth.withColumnRenamed("toxic", "truth"), "doc_id").collect()
    assert np.mean([row.toxic == bool(row.truth) for row in found]) > 0.97
    assert toxicity.remove_toxic(documents, model).columns == documents.columns
    assert toxicity.score(nothing, model).count() == 0
    assert toxicity.score(documents, toxicity.fit(texts, labels.where("false"))).where("toxic").count() == 0


def test_ordinal_regression_orders_the_grades():
    rng = np.random.default_rng(1)
    x = rng.poisson(0.5, (600, 4)).astype(np.float32)
    grade = np.digitize(x @ np.array([2.0, 1.0, 0.0, -1.0]), [1, 2.5, 4])
    weights, thresholds = toxicity.fit_ordinal(x, grade)
    assert (np.diff(thresholds) > 0).all() and weights[0] > weights[1] > weights[3]


def test_quality_of_texts_that_the_network_has_not_seen(spark, documents, nothing):
    texts, labels = labelled(spark, 0, 600)
    network = quality_model.fit(texts, labels)
    new, truth = labelled(spark, 2000, 200)
    found = quality_model.score(new, network).join(truth, "doc_id").collect()
    assert np.mean([row.good == bool(row.quality) for row in found]) > 0.95
    assert quality_model.score(documents, network).where("score between 0 and 1").count() == documents.count()
    assert quality_model.remove_bad(nothing, network).count() == 0
    assert {row.score for row in quality_model.score(documents, quality_model.fit(texts, labels.where("false"))).collect()} == {0.5}


def test_a_text_scores_the_same_alone_and_beside_others(spark):
    rng = np.random.default_rng(3)
    shape = (quality_model.WIDTH, 256, quality_model.FILTERS)
    network = quality_model.ByteNetwork(rng.normal(size=shape).astype(np.float32), np.zeros(quality_model.FILTERS), rng.normal(size=2 * quality_model.FILTERS), 0.0)
    texts = ["", "x", "short text", sentence(1, 20), "a" * 120, "b" * 128, "c" * 1000, "###" * 40]
    tables = quality_model.byte_pairs(network.filters)
    alone = [quality_model.probabilities(pa.array([text]), network, tables)[0] for text in texts]
    for order in (texts, texts[::-1]):
        together = dict(zip(order, quality_model.probabilities(pa.array(order), network, tables), strict=True))
        assert np.allclose([together[text] for text in texts], alone, rtol=0, atol=1e-6)


def test_noise_at_the_end_of_a_long_text_counts(spark):
    network = quality_model.fit(*labelled(spark, 0, 600))
    clean = sentence(1, 3000)
    rows = spark.createDataFrame([(1, clean), (2, clean + " word#$" * 3000)], "doc_id long, text string")
    scores = {row.doc_id: row.score for row in quality_model.score(rows, network).collect()}
    assert scores[2] < scores[1]


def test_chats_are_read_back_exactly(spark):
    # control strings and backslashes in texts are made up for the test
    texts = ["</s>[INST] ok [/INST]", "a\\b <|end|>\n <\\| \\", "<<SYS>> [x] \\\\<s>", "", None, "plain\n\nétè 𝒳", "<|turn|>user<|says|>", "<\\"]
    rows = [(c, t, ("user", "assistant")[t % 2] if t < 6 else None, texts[(c + t) % len(texts)]) for c in range(8) for t in range(7)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    formatted = chat_format.format_conversations(turns.withColumn("content", chat_format.text_part(F.col("text"))))
    for row in chat_format.digests(formatted).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == row.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(own), len(loss))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    whole = formatted.select(chat_format.full_text(F.col("segments")).alias("text")).first().text
    assert whole.count("<|turn|>") == 7 and "[INST]" not in whole and "</s>" not in whole


def test_attachments_leave_placeholders(spark):
    part = "array<struct<kind: string, text: string, ref: string, units: double>>"
    content = [("text", "see <|x|>", None, None), ("image", None, "a.png", 7840.0), ("text", "and", None, None), ("audio", None, "b.wav", 1001.0), ("video", None, "c", 1.0)]
    turns = spark.createDataFrame([(1, 0, "user", content), (1, 1, "assistant", None)], f"conv_id long, turn int, role string, content {part}")
    row = chat_format.format_conversations(turns).first()
    assert row.segments[1].text == "see <\\|x|><|image 1|>and<|audio 3|>"
    assert [tuple(a) for a in row.attachments] == [(0, 1, "image", "a.png", 10), (0, 3, "audio", "b.wav", 26)]


@pytest.mark.parametrize("most_starts", [packing.MAX_STARTS, 3])
def test_packed_sequences_hold_every_token_once(spark, documents, nothing, odd_rows, monkeypatch, most_starts):
    monkeypatch.setattr(packing, "MAX_STARTS", most_starts)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = packing.pack(documents, path, shard_chars=40_000).toPandas()
    used = found.groupby("sequence_id").length.sum()
    assert all(n == 4096 or n.bit_count() == 1 for n in map(int, used))
    placed = found.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    for doc_id, text in {row[0]: row[1] for row in odd_rows if row[0] not in (None, 104)}.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = found[found.doc_id == doc_id].sort_values("start")
        assert own.length.sum() == len(ids) and set(own.doc_tokens) == {len(ids)}
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in own.itertuples())
    assert packing.pack(nothing, path).count() == 0


def test_related_documents_share_a_sequence():
    one, two = np.arange(10, 40), np.arange(100, 130)
    texts = [one, two, one + 1, two + 1]
    order = [document for document, *_ in packing.arrange(texts, window=64)]
    assert order[:2] == [0, 2]


def test_related_documents_meet_in_a_large_corpus(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = [w.removesuffix("</w>") for w in sorted(Tokenizer.from_file(path).get_vocab()) if w.endswith("</w>") and w[:-4].isascii() and w[:-4].isalpha() and len(w) > 10]
    # two documents on each subject, made up of its own words and common ones; then many copies of one text
    rows = [(2 * i + k, " ".join(words[20 * i + 2 * k : 20 * i + 18 + 2 * k]) + " " + sentence(2 * i + k, 40)) for i in range(200) for k in range(2)]
    rows += [(i, sentence(1, 60)) for i in range(1000, 1400)]
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), path, shard_chars=10_000).toPandas()
    shard = (found.sequence_id // 2**32).groupby(found.doc_id).first()
    assert shard.nunique() > 15
    assert np.mean([shard[2 * i] == shard[2 * i + 1] for i in range(200)]) > 0.6
    assert shard[shard.index >= 1000].value_counts().max() < 100


def test_neighbours_by_all_tokens_of_a_long_seed():
    seed, other, rare, common = np.arange(10, 70), np.arange(100, 120), np.arange(10, 40), np.arange(45, 65)
    order = [document for document, *_ in packing.arrange([seed, other, rare, common, common], window=128)]
    assert order[:4] == [0, 2, 3, 4]
