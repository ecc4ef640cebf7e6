"""Token ids of whole texts for byte-pair vocabularies that end words with a mark and drop white space.

The ids of a text are those of its words one after the other. So each distinct
word of a batch is encoded once, and its merges run in ``tiktoken``, which needs
a fraction of the time: the merges become its ranks, with a code point that no
text contains as the end mark. Words beyond Latin-1 go through the tokenizer
itself, which also normalises them.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from telemetry_spark.llm import text

END = "\U0010ffff"
SUFFIX = "</w>"
PLAIN = r"^[\x21-\x7e\x{a1}-\x{ff}]+$"


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTokenizer:
    """Encodes texts as the tokenizer in the JSON text ``source`` does without special tokens."""

    def __init__(self, source: str):
        self.full = Tokenizer.from_str(source)
        parsed = json.loads(source)
        model, letters = parsed["model"], byte_letters()
        split = next(step for step in parsed["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split")
        self.piece = regex.compile(split["pattern"]["Regex"])
        end = END.encode()

        def raw(token: str) -> bytes:
            bare = token.removesuffix(SUFFIX)
            return bytes(letters[c] for c in bare) + (end if bare != token else b"")

        ranks = {bytes([b]): b for b in range(256)}
        ids = dict.fromkeys(range(256), -1) | {b: model["vocab"][c] for c, b in letters.items()}
        for size in range(1, len(end) + 1):
            for letter, b in letters.items():
                ids[len(ranks)] = model["vocab"][letter + SUFFIX] if size == len(end) else -1
                ranks[bytes([b]) + end[:size]] = len(ranks)
        for merge in model["merges"]:
            token = "".join(merge if isinstance(merge, list) else merge.split(" "))
            ids[len(ranks)] = model["vocab"][token]
            ranks[raw(token)] = len(ranks)
        self.ids = np.array([ids[i] for i in range(len(ranks))], np.int32)
        self.ends = np.array([rank.endswith(end) for rank in ranks])
        self.special = [token["content"] for token in parsed["added_tokens"]]
        self.fast = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start; a null text has none."""
        found, row = text.words(text.utf8(texts)[0])
        code, distinct = text.coded(found)
        ids, starts = text.runs(*self._words(distinct), code)
        return ids, starts[np.searchsorted(row, np.arange(len(texts) + 1))]

    def _words(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in a row, and where each word's ids start."""
        plain = pc.match_substring_regex(distinct, PLAIN).to_numpy(zero_copy_only=False)
        for token in self.special:
            plain &= ~pc.match_substring(distinct, token).to_numpy(zero_copy_only=False)
        marked = self.piece.sub("\\g<0>\n", " ".join(distinct.filter(pa.array(plain)).to_pylist()).lower())
        code, pieces = text.coded(pa.array(marked.replace(" ", "").split("\n")[:-1], pa.string()))
        ranks = np.array(self.fast.encode_ordinary(" ".join(piece + END for piece in pieces.to_pylist())), np.int64)
        piece_ids, piece_starts = text.runs(self.ids[ranks], np.r_[0, np.flatnonzero(self.ends[ranks]) + 1], code)
        fast_starts = piece_starts[np.r_[0, np.cumsum([word.count("\n") for word in marked.split(" ")])]] if plain.any() else np.zeros(1, np.int64)
        if plain.all():
            return piece_ids, fast_starts
        # the other words come after the plain ones, then all are put in order
        others = [e.ids for e in self.full.encode_batch(distinct.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)]
        ids = np.concatenate([piece_ids, *(np.array(x, np.int32) for x in others)])
        starts = np.r_[fast_starts, fast_starts[-1] + np.cumsum([len(x) for x in others])]
        place = np.zeros(len(distinct), np.int64)
        place[np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)]] = np.arange(len(distinct))
        return text.runs(ids, starts, place)
