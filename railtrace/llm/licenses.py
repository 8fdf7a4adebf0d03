"""License scan with a positional index of rare licence words.

The index holds the places of words in licence phrases. Of each text, only the rarest
licence words are looked up: each occurrence proposes a place where a phrase would
start, and the phrase counts where its rare words agree and all of its words stand in
order from there. A licence is found by its notices (short phrases that name it) or
by its text, for which all mandatory key phrases must follow one another at about the
distance they have in the licence.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from railtrace.llm.texts import document_frequencies, per_text, plain_words, text_bytes

#: Phrases counted in every text, with the label each gives.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Further notices that name a licence.
NOTICES = {
    "mit license": "mit",
    "spdx license identifier mit": "mit",
    "spdx license identifier apache 2": "apache-2",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu library general public license": "lgpl",
    "mozilla public license": "mpl",
    "mozilla public license v 2 0": "mpl-2",
    "mozilla public license version 2 0": "mpl-2",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution 4 0": "cc-by",
}

#: Licence texts and file headers with the label each gives. Phrases in brackets are mandatory.
LICENSE_TEXTS = [
    (
        "mit",
        """[Permission is hereby granted, free of charge, to any person obtaining a copy] of this software and
        associated documentation files (the "Software"), [to deal in the Software without restriction], including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: [The above copyright notice and this permission notice shall be included in all copies] or
        substantial portions of the Software. [THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND]""",
    ),
    (
        "bsd-2-clause",
        """[Redistribution and use in source and binary forms, with or without modification, are permitted] provided that
        the following conditions are met: 1. [Redistributions of source code must retain the above copyright notice],
        this list of conditions and the following disclaimer. 2. [Redistributions in binary form must reproduce the
        above copyright notice], this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. [THIS SOFTWARE IS PROVIDED BY]""",
    ),
    (
        "bsd-3-clause",
        """[Redistribution and use in source and binary forms, with or without modification, are permitted] provided that
        the following conditions are met: 1. [Redistributions of source code must retain the above copyright notice],
        this list of conditions and the following disclaimer. 2. [Redistributions in binary form must reproduce the
        above copyright notice], this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. 3. [Neither the name of] the copyright holder nor the names of its
        contributors [may be used to endorse or promote products derived from this software] without specific prior
        written permission. [THIS SOFTWARE IS PROVIDED BY]""",
    ),
    (
        "isc",
        """[Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted], provided that the above copyright notice and this permission notice appear in all copies.
        [THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES]""",
    ),
    (
        "unlicense",
        """[This is free and unencumbered software released into the public domain.] [Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software]""",
    ),
    (
        "apache-2",
        """[you may not use this file except in compliance with the License.] You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 [Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS]""",
    ),
    (
        "gpl-2",
        """[under the terms of the GNU General Public License as published by the Free Software Foundation]; either
        [version 2 of the License]""",
    ),
    (
        "gpl-3",
        """[under the terms of the GNU General Public License as published by the Free Software Foundation], either
        [version 3 of the License]""",
    ),
]


def key_phrases(text: str) -> list[tuple[int, str]]:
    """The phrases in brackets, as plain words, with the word each starts at."""
    place, found = 0, []
    for i, part in enumerate(re.split(r"[\[\]]", text)):
        words = plain_words(part.encode())
        if i % 2:
            found.append((place, b" ".join(words).decode()))
        place += len(words)
    return found


KEY_PHRASES = [(label, key_phrases(text)) for label, text in LICENSE_TEXTS]

SCAN = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("n_words", "n_base", "first_word", "last_word")]
    + [T.StructField(name, T.StringType()) for name in ("base_labels", "labels")]
    + [T.StructField("score", T.DoubleType())]
)


def _phrases() -> list[str]:
    return list(dict.fromkeys([*BASE_PHRASES, *NOTICES, *(phrase for _, parts in KEY_PHRASES for _, phrase in parts)]))


class PhraseIndex:
    """Places of words in phrases, looked up by the words of highest IDF that a text has."""

    def __init__(self, frequencies: dict[bytes, int], anchors: int = 2) -> None:
        rarity = lambda word: (-math.log1p(frequencies.get(word, 0)), word)
        phrases = [tuple(phrase.encode().split()) for phrase in _phrases()]
        self.vocabulary = frozenset(word for phrase in phrases for word in phrase)
        self.rarest = [(phrase, frozenset(phrase), sorted(set(phrase), key=rarity, reverse=True)[:anchors]) for phrase in phrases]

    def find(self, words: list[bytes]) -> dict[str, list[int]]:
        """Where each phrase starts in ``words``: its rare words agree on the start and all its words follow."""
        own = self.vocabulary.intersection(words)
        postings = defaultdict(list)
        # a phrase can only stand in a text that has all of its words
        for phrase, needed, rarest in self.rarest:
            if needed <= own:
                for word in rarest:
                    postings[word].append((phrase.index(word), phrase, len(rarest)))
        if not postings:
            return {}
        votes = Counter()
        for place, word in enumerate(words):
            if word in postings:
                votes.update((place - offset, phrase, asked) for offset, phrase, asked in postings[word])
        found = defaultdict(list)
        for (start, phrase, asked), agreeing in votes.items():
            if start >= 0 and agreeing == asked and tuple(words[start : start + len(phrase)]) == phrase:
                found[b" ".join(phrase).decode()].append(start)
        return found


def text_share(found: dict[str, list[int]], parts: list[tuple[int, str]], slack: int = 15) -> float:
    """The largest share of a licence's key phrases that stand at their distances from one another, give or take ``slack`` words."""
    starts = [place - offset for offset, phrase in parts for place in found.get(phrase, ())]
    near = lambda start: sum(any(abs(place - offset - start) <= slack for place in found.get(phrase, ())) for offset, phrase in parts)
    return max(map(near, starts), default=0) / len(parts)


def scan_function(frequencies: dict[bytes, int]):
    """The column function that scans a text's bytes and gives the struct ``SCAN``."""

    def start():
        index = PhraseIndex(frequencies)

        def scan(text: bytes) -> tuple:
            words = plain_words(text)
            found = index.find(words)
            if not found:
                return len(words), 0, None, None, "", "", 0.0
            base = [place for phrase in BASE_PHRASES for place in found.get(phrase, ())]
            named = {label for phrase, label in (BASE_PHRASES | NOTICES).items() if phrase in found}
            shares = [(text_share(found, parts), label) for label, parts in KEY_PHRASES]
            complete = {label for share, label in shares if share == 1}
            return (
                len(words),
                len(base),
                min(base, default=None),
                max(base, default=None),
                ",".join(sorted({BASE_PHRASES[phrase] for phrase in BASE_PHRASES if phrase in found})),
                ",".join(sorted(named | complete)),
                1.0 if named else max(shares)[0],
            )

        return scan

    return per_text(start, SCAN)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id`` and what the scan found, one row per document.

    ``n_base`` counts the places of the base phrases and ``first_word`` and
    ``last_word`` are the first and last of them (null without any). ``labels``
    are all licences found, ``score`` is 1 for a named or complete licence and else
    the largest share of a licence text's key phrases. A null or empty text has no
    words and no labels. Repeated rows are scanned alike.
    """
    vocabulary = {word.encode() for phrase in _phrases() for word in phrase.split()}
    scan = scan_function(document_frequencies(docs, vocabulary))
    return docs.select("doc_id", scan(text_bytes("text")).alias("found")).select("doc_id", "found.*")
