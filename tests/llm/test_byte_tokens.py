"""Encoding and decoding against the tokenizers library."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from telemetry_spark.llm import byte_tokens


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def source(vocabulary) -> str:
    with open(vocabulary, encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def tokenizer(source):
    return byte_tokens.ByteTokenizer(source)


@pytest.fixture(scope="module")
def decoder(source):
    return byte_tokens.ByteDecoder(source)


def library_ids(vocabulary: str, texts: list[str | None]) -> list[list[int]]:
    return [found.ids for found in Tokenizer.from_file(vocabulary).encode_batch([text or "" for text in texts], add_special_tokens=False)]


def test_every_token_encodes_to_itself(vocabulary, tokenizer):
    tokens = Tokenizer.from_file(vocabulary).get_vocab()
    assert all(tokenizer.piece(token) == [number] for token, number in tokens.items() if token not in tokenizer.special)


def test_random_texts_and_special_tokens(vocabulary, tokenizer, decoder):
    letters = [*"abc  tionTHE'srell09.,!\n\t 　 \x1c\x85éñ日𝒳́\r<|>", "<|endoftext|>", "  ", "\n\n", "'ll", "aaaa"]
    rng = random.Random(1)
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(4000)]
    texts += [None, "", "<|endoftext|>", "a<|endo", "ftext|>", "<|endoftext|><|endoftext|> b  ", "x" * 3000, " " * 3000, "aab" * 2000]
    ids, starts = tokenizer.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)] == library_ids(vocabulary, texts)
    assert decoder.decode(ids, starts) == [text or "" for text in texts]


def test_ids_cut_inside_a_character_decode_like_the_library(vocabulary, decoder):
    ids = library_ids(vocabulary, ["日本 𝒳"])[0]
    starts = list(range(len(ids) + 1))
    assert decoder.decode(pa.array(ids).to_numpy(), pa.array(starts).to_numpy()) == [Tokenizer.from_file(vocabulary).decode([i]) for i in ids]


def test_documents(documents, odd_rows, nothing, vocabulary):
    encoded = byte_tokens.encode(documents, vocabulary)
    wanted = library_ids(vocabulary, [row[1] for row in odd_rows])
    found = [(row.doc_id, row.n_tokens, memoryview(row.ids).cast("I").tolist()) for row in encoded.collect()]
    assert sorted(map(str, found)) == sorted(str((row[0], len(ids), ids)) for row, ids in zip(odd_rows, wanted, strict=True))
    assert sorted(map(str, byte_tokens.decode(encoded, vocabulary).select("doc_id", "text").collect())) == sorted(
        map(str, documents.selectExpr("doc_id", "coalesce(text, '') as text").collect())
    )
    assert byte_tokens.decode(byte_tokens.encode(nothing, vocabulary), vocabulary).count() == 0
