"""Quality rules, languages, licences and token counts against slow plain versions."""

import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from telemetry_spark.llm import language_id, license_scan, quality_rules, token_counts
from tests.llm.conftest import sentence


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_base_counts_match_a_plain_count(spark, documents, nothing, odd_rows):
    lines = sentence(3, 12) + "\n"
    extra = [(200, lines * 3 + "\n\n" + sentence(4, 9), "en", "", ""), (201, "a b c d e f g h a b c d e f g h", "en", "", "")]
    rows = documents.unionByName(spark.createDataFrame(extra, documents.schema))
    found = quality_rules.score(rows, quality_rules.fit(rows)).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    wanted = Counter((row[0], *plain_counts(row[1])) for row in [*odd_rows, *extra])
    assert Counter((row.doc_id, *(row[c] for c in columns)) for row in found) == wanted
    assert all(row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words) for row in found)
    assert quality_rules.score(nothing, quality_rules.fit(nothing)).count() == 0


def test_strange_characters_are_far_from_every_language(spark, documents):
    junk = spark.createDataFrame([(1, sentence(5, 60)), (2, " ".join(w + "#%&" for w in sentence(5, 60).upper().split()))], "doc_id long, text string")
    kept = {row.doc_id: row.kept for row in quality_rules.score(junk, quality_rules.fit(documents)).collect()}
    assert kept == {1: True, 2: False}


def test_languages_of_texts_that_the_models_have_not_seen(spark, documents, nothing):
    models = language_id.fit(documents)
    new = [(i, sentence(1000 + i, 12, lang), lang) for i, lang in enumerate(["en", "fr"] * 20)]
    new += [(90, None, "und"), (91, "", "und"), (92, "12 34 %", "und")]
    rows = spark.createDataFrame(new, "doc_id long, text string, lang string")
    found = language_id.predict(rows, models).join(rows, "doc_id").collect()
    assert all(row.lang_pred == row.lang and 0 <= row.score <= 1 for row in found) and len(found) == len(new)
    assert {row.lang_pred for row in language_id.predict(documents, language_id.fit(nothing)).collect()} == {"und"}


def test_smoothed_probabilities_sum_to_one(documents):
    models = language_id.fit(documents)
    letters = np.arange(65536, dtype=np.uint64)
    for context in ("the", "riv", "xqz"):
        packed = sum(np.uint64(ord(c)) << np.uint64(16 * (3 - i)) for i, c in enumerate(context)) | letters
        assert np.allclose(language_id.probability(models.levels, packed).sum(axis=0), 1, atol=1e-6)


def test_phrases_and_notices(spark, nothing):
    texts = {
        1: "Xx. This work is licensed under the GNU General Public License, version 3.", 2: "general public of the license", 3: "All rights reserved. ALL RIGHTS RESERVED",
        4: "Licensed under CC BY-NC 4.0.", 5: "Licensed under the Apache License, Version 2.0 (x)", 6: None, 7: "", 8: "éall rights reserved all-rights.reserved",
    }
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in license_scan.scan(rows).collect()}
    assert found == {
        1: (13, 1, 8, 8, "gpl", "gpl"), 2: (5, 0, None, None, "", ""), 3: (6, 2, 0, 3, "reserved", "reserved"), 4: (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc"),
        5: (9, 0, None, None, "", "apache-2.0"), 6: (0, 0, None, None, "", ""), 7: (0, 0, None, None, "", ""), 8: (6, 1, 3, 3, "reserved", "reserved"),
    }
    assert license_scan.scan(nothing).count() == 0


@pytest.mark.parametrize("rule", ["first", "most"])
def test_section_tokens_add_up_to_the_whole_text(spark, documents, nothing, odd_rows, rule):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    import base64

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    encoding = tiktoken.Encoding("t", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [row[:2] for row in odd_rows if row[0] not in (None, 104)] + [(300, "one\n\n\n  two\n"), (301, "\n\n")]
    found = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path, rule).toPandas()
    assert found.groupby("doc_id").tokens.sum().to_dict() == {i: len(encoding.encode_ordinary(t or "")) for i, t in rows}
    assert found.groupby("doc_id").end.max().to_dict() == {i: len(t or "") for i, t in rows}
    assert token_counts.count_tokens(nothing, path).count() == 0


def test_a_token_over_a_border_goes_where_the_rule_says():
    ends, borders = np.array([3, 8]), np.array([0, 4])
    assert token_counts.allocate(ends, borders, "first").tolist() == [0, 0]
    assert token_counts.allocate(ends, borders, "most").tolist() == [0, 1]


def test_texts_without_letters_have_no_language(spark, documents):
    rows = spark.createDataFrame([(1, "❤️ 12"), (2, "1️⃣"), (3, "12 – 34"), (4, "ñ"), (5, "12 the 34")], "doc_id long, text string")
    found = {row.doc_id: row.lang_pred for row in language_id.predict(rows, language_id.fit(documents)).collect()}
    assert [found[i] == "und" for i in range(1, 6)] == [True, True, True, False, False]


def test_references_do_not_depend_on_partitions(documents):
    one, many = (quality_rules.fit(documents.repartition(parts)) for parts in (1, 7))
    assert one.vocabulary == many.vocabulary
    assert np.array_equal(one.words, many.words) and np.array_equal(one.classes, many.classes)


def test_limits_of_languages_hold_for_all_training_texts(spark):
    size = 50_000
    rows = spark.createDataFrame([(i, sentence(i, 12), "en") for i in range(size)], "doc_id long, text string, lang string")
    unsure = language_id.predict(rows, language_id.fit(rows)).where("unsure").count()
    assert abs(unsure - language_id.REJECTED * size) <= size / 10_000
