"""License notices in texts: exact phrases, and an exact set-similarity join with known notices.

Texts are cut into overlapping blocks of words. A notice is found in a block if the block holds
at least ``CONTAINED`` of its distinct words. All words are put in one order, rarest in the
documents first. A block that holds enough of a notice then has one of the notice's first few
words (the prefix filter), enough words of its own (length), and enough of both behind the first
word they share (position); only what passes all three is compared.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.llm.lexical_search import terms_of

CONTAINED = 0.8
#: A block has so many words and starts every half block, so notices of half a block lie whole in one.
BLOCK_WORDS = 128
#: Words that name a license wherever they follow each other.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Wording of common license notices, from the licenses' own instructions for use.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
            "to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "licensed under the GNU Lesser General Public License, version 3"),
    ("agpl", "licensed under the GNU Affero General Public License, version 3"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]
FOUND = (T.StructType().add("n_words", T.LongType()).add("n_base", T.LongType()).add("first_word", T.LongType()).add("last_word", T.LongType())
         .add("base_labels", T.StringType()).add("labels", T.StringType()).add("score", T.DoubleType()))


def phrase_places(words: list[bytes], phrase: list[bytes]) -> Iterator[int]:
    """Each place where the words of ``phrase`` follow each other."""
    at = -1
    for _ in range(words.count(phrase[0])):
        at = words.index(phrase[0], at + 1)
        if words[at:at + len(phrase)] == phrase:
            yield at


class NoticeIndex:
    """Notices by the first of their words, with all words ordered by ``frequency``, rarest first."""

    def __init__(self, notices: list[tuple[str, str]], frequency: dict[bytes, int]):
        self.labels = [label for label, _ in notices]
        self.sets = [frozenset(terms_of(notice.encode())) for _, notice in notices]
        ordered = sorted(frozenset().union(*self.sets), key=lambda word: (frequency.get(word, 0), word))
        self.rank = {word: i for i, word in enumerate(ordered)}
        self.least = [math.ceil(CONTAINED * len(words) - 1e-9) for words in self.sets]
        self.first: dict[bytes, list[tuple[int, int]]] = defaultdict(list)  # word: notices, and how many of their words follow
        for i, words in enumerate(self.sets):
            for place, word in enumerate(sorted(words, key=self.rank.__getitem__)[:len(words) - self.least[i] + 1]):
                self.first[word].append((i, len(words) - place))

    def in_block(self, block: set[bytes]) -> dict[int, float]:
        """Notices that ``block`` holds enough of, with the share held.

        Of notices that differ in few words, such as versions of one license, the one held best
        counts, and the longest of those.
        """
        ordered = sorted(block & self.rank.keys(), key=self.rank.__getitem__)
        possible: dict[int, bool] = {}
        for place, word in enumerate(ordered):
            for i, rest in self.first.get(word, ()):
                possible.setdefault(i, min(rest, len(ordered) - place) >= self.least[i])  # decided by the first shared word
        shared = {i: len(self.sets[i] & block) for i, enough in possible.items() if enough}
        held = {i: (n / len(self.sets[i]), n) for i, n in shared.items() if n >= self.least[i]}
        return {i: best[0] for i, best in held.items()
                if not any(other > best and len(self.sets[i] & self.sets[j]) >= self.least[i] for j, other in held.items())}

    def search(self, words: list[bytes]) -> dict[str, float]:
        """Labels of all notices in a text, with the best share held."""
        half = BLOCK_WORDS // 2
        starts = {half * max(0, at // half - back) for at, word in enumerate(words) if word in self.first for back in (0, 1)}
        found: dict[str, float] = {}
        for start in starts:
            for i, share in self.in_block(set(words[start:start + BLOCK_WORDS])).items():
                found[self.labels[i]] = max(share, found.get(self.labels[i], 0.0))
        return found


def word_frequencies(docs: DataFrame, text: str, words: frozenset[bytes]) -> dict[bytes, int]:
    """How often each of ``words`` occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()).to_pylist():
                found.update(filter(words.__contains__, terms_of(value)))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counts = docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row.word): row.n for row in counts.collect()}  # one row for each word asked for


def license_scanner(docs: DataFrame, text: str = "text", phrases: dict[str, str] | None = None,
                    notices: list[tuple[str, str]] | None = None) -> Callable[[Column | str], Column]:
    """A function of a text column: struct of the licenses that a text names.

    n_words counts words: runs of ASCII letters and digits and of characters beyond ASCII, A to Z in
    lower case. n_base counts the places of all ``phrases`` {words: label}, first_word and last_word
    are the least and largest place (null without any), base_labels their labels. labels has
    those of ``notices`` [(label, wording)] too; both are sorted and joined by commas. score is 1 with a
    phrase, else the best share of a notice that is held, and 0 without any. A null text counts as
    empty. ``docs`` serves to order the words by their frequency, which changes no result.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    worded = [(terms_of(words.encode()), label) for words, label in phrases.items()]
    known = frozenset(word for _, notice in notices for word in terms_of(notice.encode()))
    index = NoticeIndex(notices, word_frequencies(docs, text, known))

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for value in texts.cast(pa.binary()).to_pylist():
                words = terms_of(value)
                places = [(at, label) for phrase, label in worded for at in phrase_places(words, phrase)]
                base = {label for _, label in places}
                found = index.search(words)
                starts = [at for at, _ in places]
                rows.append({"n_words": len(words), "n_base": len(places), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                             "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | found.keys())),
                             "score": 1.0 if places else max(found.values(), default=0.0)})
            yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                                            ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]))

    return scan
