"""Licences that texts name, by a positional index of rare licence words.

Each notice in ``NOTICES`` is indexed by its ``RARE_WORDS`` rarest words and
their places. Rarity is measured on all texts. A text's own such words vote for
a notice at the place where it would have to start; a notice with enough votes
for one start is reported if its key phrase stands at the right place too.

Beside that, the places of the plain phrases in ``PHRASES`` are counted. Words
are runs of digits, ASCII letters (in lower case) and characters beyond ASCII.
All work is column expressions on one row at a time; a null text has no words.
"""

from __future__ import annotations

import json
from math import log

from pyspark.sql import Column, DataFrame, functions as F

#: Phrases that decide a label by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual notices of public licences: label, words, and the key phrase that must be there.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("gpl", "is licensed under the gnu general public license version", "gnu general public license"),
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
]
RARE_WORDS = 4
ENOUGH = 0.75

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), BETWEEN), "")


def _texts(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def word_rarity(documents: DataFrame) -> dict[str, float]:
    """Inverse document frequency of each word of the notices, over all texts."""
    vocabulary = sorted({word for _, notice, _ in NOTICES for word in notice.split()})
    counted = documents.select(F.explode(F.array_append(F.array_intersect(words_of(F.col("text")), _texts(vocabulary)), "")).alias("word")).groupBy("word").count().collect()
    found = {row["word"]: row["count"] for row in counted}
    return {word: log((found.get("", 0) + 1) / (found.get(word, 0) + 1)) for word in vocabulary}


def _index(rarity: dict[str, float]) -> tuple[dict[str, list], list[dict]]:
    """Postings (notice and place by word), and what to check of each notice."""
    postings: dict[str, list] = {}
    notices = []
    for number, (label, notice, key) in enumerate(NOTICES):
        words, key_words = notice.split(), key.split()
        rare = sorted(set(words), key=lambda word: (-rarity[word], word))[:RARE_WORDS]
        places = [(word, place) for place, word in enumerate(words) if word in rare]
        for word, place in places:
            postings.setdefault(word, []).append({"notice": number, "place": place})
        at = next(i for i in range(len(words)) if words[i : i + len(key_words)] == key_words)
        notices.append({"label": label, "votes": len(places), "key": key_words, "key_place": at})
    return postings, notices


def scan(documents: DataFrame, rarity: dict[str, float] | None = None) -> DataFrame:
    """One row per document.

    Returns doc_id, ``n_words``, ``n_base`` (places of the plain phrases), the
    smallest and largest of these places (``first_word``, ``last_word``, from 0),
    ``base_labels``, ``labels`` (with those of the notices) and ``score``: the
    largest share of a reported notice's rare words, 1 where only a plain phrase
    decides, 0 without a label.
    """
    postings, notices = _index(word_rarity(documents) if rarity is None else rarity)
    phrases = {phrase: phrase.split() for phrase in PHRASES}
    starts = sorted({words[0] for words in phrases.values()})
    posted = F.from_json(F.lit(json.dumps(postings)), "map<string, array<struct<notice: int, place: int>>>")
    known = F.from_json(F.lit(json.dumps(notices)), "array<struct<label: string, votes: int, key: array<string>, key_place: int>>")
    rare = _texts(sorted(postings))

    def phrase_at(word: Column, i: Column) -> Column:
        found = F.lit(None).cast("string")
        for phrase, words in phrases.items():
            same = word == words[0]
            for step, other in enumerate(words[1:], start=1):
                same = same & (F.get("words", i + step) == other)
            found = F.when(same, PHRASES[phrase]).otherwise(found)
        return F.struct(found.alias("label"), i.cast("long").alias("place"))

    # only texts with a word that matters keep their words
    kept = documents.select("doc_id", words_of(F.col("text")).alias("all_words")).select(
        "doc_id", F.size("all_words").cast("long").alias("n_words"),
        F.when(F.arrays_overlap("all_words", F.array_union(rare, _texts(starts))), F.col("all_words")).otherwise(F.array().cast("array<string>")).alias("words"),
    )
    base = kept.withColumns({
        "base": F.filter(F.transform("words", phrase_at), lambda x: x["label"].isNotNull()),
        "votes": F.array_sort(F.flatten(F.transform(
            F.filter(F.transform("words", lambda word, i: F.struct(word.alias("word"), i.alias("i"))), lambda x: F.array_contains(rare, x["word"])),
            lambda x: F.transform(F.element_at(posted, x["word"]), lambda p: F.struct(p["notice"].alias("notice"), (x["i"] - p["place"]).alias("start"))),
        ))),
    })
    # equal votes lie in a row; each run is a notice at one start
    runs = base.withColumn("cuts", F.filter(F.transform("votes", lambda vote, i: F.when((i == 0) | (vote != F.get("votes", i - 1)), i)), lambda i: i.isNotNull()))
    matched = runs.withColumn("matched", F.transform("cuts", lambda cut, k: F.struct(
        F.get("votes", cut)["start"].alias("start"), F.get(known, F.get("votes", cut)["notice"]).alias("notice"),
        (F.coalesce(F.get("cuts", k + 1), F.size("votes")) - cut).alias("votes"),
    )))
    verified = matched.withColumn("verified", F.filter("matched", lambda m: (
        (m["votes"] >= F.lit(ENOUGH) * m["notice"]["votes"]) & (m["start"] + m["notice"]["key_place"] >= 0)
        & (F.slice("words", F.greatest(m["start"] + m["notice"]["key_place"] + 1, F.lit(1)), F.size(m["notice"]["key"])) == m["notice"]["key"])
    )))
    labels = F.transform("base", lambda x: x["label"])
    places = F.transform("base", lambda x: x["place"])
    joined = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    best = F.array_max(F.transform("verified", lambda m: m["votes"] / m["notice"]["votes"]))
    return verified.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(labels).alias("base_labels"), joined(F.concat(labels, F.transform("verified", lambda m: m["notice"]["label"]))).alias("labels"),
        F.when(best.isNotNull(), F.least(best, F.lit(1.0))).when(F.size("base") > 0, 1.0).otherwise(0.0).alias("score"),
    )
