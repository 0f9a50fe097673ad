"""Find licences in texts: notice phrases, identifier tags and the expressions behind them.

One Aho-Corasick pass over a text's words finds all phrases and tags.  The
expression behind a tag, such as ``(MIT OR GPL-2.0-only) AND CC-BY-4.0``, is
read with a shunting-yard parser.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pubsignal.llm.columns import map_texts
from pubsignal.llm.words import ALPHANUMERIC, Texts
from pubsignal.session import load_table

# Names of licences, counted wherever they stand.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further names and notices, by the licence that they belong to.
NOTICES = {
    "mit": ["permission is hereby granted free of charge", "mit licence", "expat license"],
    "apache": ["apache 2 0 license", "apache software license", "apache licence"],
    "bsd": ["redistribution and use in source and binary forms", "bsd license", "bsd licence", "bsd 2 clause",
            "bsd 3 clause", "2 clause bsd", "3 clause bsd"],
    "isc": ["isc license", "isc licence",
            "permission to use copy modify and or distribute this software for any purpose"],
    "zlib": ["zlib license", "zlib libpng license"],
    "bsl": ["boost software license"],
    "cc0": ["creative commons zero", "cc0 1 0", "cc0 license"],
    "unlicense": ["unlicense", "this is free and unencumbered software released into the public domain"],
    "cc-by": ["cc by 2", "cc by 3", "cc by 4", "creative commons attribution"],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike"],
    "cc-by-nd": ["cc by nd", "creative commons attribution noderivatives", "creative commons attribution noderivs",
                 "creative commons attribution no derivatives"],
    "cc-by-nc": ["cc by nc", "creative commons attribution noncommercial",
                 "creative commons attribution non commercial"],
    "artistic": ["artistic license"],
    "ofl": ["sil open font license", "open font license"],
    "mpl": ["mozilla public license", "mpl 2 0"],
    "epl": ["eclipse public license"],
    "cddl": ["common development and distribution license"],
    "eupl": ["european union public licence", "european union public license"],
    "odbl": ["open database license"],
    "lgpl": ["lesser general public license", "library general public license", "gnu lgpl", "lgpl v2", "lgpl v3",
             "lgplv2", "lgplv3"],
    "gpl": ["gnu gpl", "gpl v2", "gpl v3", "gplv2", "gplv3", "gpl license"],
    "agpl": ["affero general public license", "gnu agpl", "agpl v3", "agplv3"],
    "proprietary": ["all rights reserved"],
}
TAG = "spdx license identifier"
# How freely text under a licence can be used, from 0 to 1; other licences count as UNKNOWN.
FREEDOM = {"cc0": 1.0, "unlicense": 1.0, "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "zlib": 1.0, "bsl": 1.0,
           "cc-by": 0.9, "artistic": 0.8, "ofl": 0.8, "mpl": 0.6, "epl": 0.6, "cddl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5,
           "eupl": 0.5, "odbl": 0.5, "gpl": 0.3, "agpl": 0.2, "cc-by-nd": 0.1, "cc-by-nc": 0.1, "proprietary": 0.0}
UNKNOWN = 0.2

_EXPRESSION = re.compile(r"SPDX-License-Identifier\W*?([(A-Za-z0-9][^\n\r]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+|\S")
_STRENGTH = {"or": 1, "and": 2, "with": 3}
# The bytes of words lower-cased, all others as spaces.
_PLAIN = bytes(c + 32 if 0x41 <= c <= 0x5A else c if ALPHANUMERIC[c] else 0x20 for c in range(256))


def family(identifier: str) -> str:
    """The licence an identifier belongs to: ``GPL-2.0-only`` is gpl."""
    name = identifier.lower().rstrip("+")
    return max((f for f in FREEDOM if name == f or name.startswith(f + "-")), key=len, default=name)


def _read(expression: str) -> tuple[tuple[set[str], float] | None, bool]:
    """The value of the longest well-formed start of an expression, and whether that is all of it."""
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        (right, b), (left, a) = values.pop(), values.pop()
        if operator == "with":
            values.append((left, (1 + a) / 2))
            return
        # The smaller set goes into the larger one, so long expressions take no longer per licence.
        small, large = sorted((left, right), key=len)
        large |= small
        values.append((large, max(a, b) if operator == "or" else min(a, b)))

    # Both stacks where the expression could last have ended; outside brackets they hold a few entries.
    complete = None
    whole, wants_value, depth = False, True, 0
    for match in _TOKEN.finditer(expression):
        token, whole = match[0], False
        word = token.lower()
        if wants_value != (token == "(" or word not in {*_STRENGTH, ")"}):
            break
        if token == "(":
            waiting.append(token)
            depth += 1
        elif token == ")":
            if not depth:
                break
            while waiting[-1] != "(":
                apply()
            waiting.pop()
            depth -= 1
        elif word in _STRENGTH:
            while waiting and _STRENGTH.get(waiting[-1], 0) >= _STRENGTH[word]:
                apply()
            waiting.append(word)
            wants_value = True
        elif token[0].isalnum():
            name = family(token)
            values.append(({name}, FREEDOM.get(name, UNKNOWN)))
            wants_value = False
        else:
            break
        if not depth and not wants_value:
            complete, whole = (values[:], waiting[:]), True
    if complete is None:
        return None, False
    values, waiting = complete
    while waiting:
        apply()
    return values[0], whole


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """The licences of an expression and how freely it lets text be used.

    A choice (or) counts as its freest part, a combination (and) as its
    strictest, and an exception (with) halves what is missing to 1.  None if
    the expression is malformed.
    """
    value, whole = _read(expression)
    return value if whole else None


FOUND = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def find_licenses(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per row, its words, the places of licence names, the licences found and their score.

    The score is how freely the text can be used under the strictest licence
    found, and 0 if there is none.  A name inside a longer one, such as the
    general public license in the lesser one, keeps its place and label but
    doesn't count in the score.  Words are lower-cased runs of ASCII
    letters, digits and non-ASCII characters; a null text has none.
    """

    def measure():
        import ahocorasick

        phrases = ahocorasick.Automaton()
        labels = {**{phrase: label for label, known in NOTICES.items() for phrase in known}, **NAMES}
        for phrase in [*labels, TAG]:
            phrases.add_word(f" {phrase} ", phrase)
        phrases.make_automaton()

        def one(raw: bytes) -> tuple:
            words = raw.translate(_PLAIN).split()
            line = f" {b' '.join(words).decode()} "
            base, places, word, seen = set(), [], 0, 0
            tagged, outer = False, []
            for end, phrase in phrases.iter(line):
                if phrase == TAG:
                    tagged = True
                    continue
                begin = end - len(phrase) - 1
                if phrase in NAMES:
                    # Matches come by their ends, so a start can lie before the last one.
                    word += line.count(" ", seen, begin) if begin >= seen else -line.count(" ", begin, seen)
                    seen = begin
                    places.append(word)
                    base.add(labels[phrase])
                # Of matches with one end, the longest comes first.
                while outer and begin <= outer[-1][0] and end > outer[-1][1]:
                    outer.pop()
                if not outer or begin > outer[-1][0] and end > outer[-1][1]:
                    outer.append((begin, end, labels[phrase]))
            all_labels = base | {label for _, _, label in outer}
            scores = [FREEDOM[label] for label in {label for _, _, label in outer}]
            if tagged:
                for tag in _EXPRESSION.finditer(raw.decode()):
                    if value := _read(tag[1])[0]:
                        all_labels |= value[0]
                        scores.append(value[1])
            return (len(words), len(places), min(places, default=None), max(places, default=None),
                    ",".join(sorted(base)), ",".join(sorted(all_labels)), min(scores, default=0.0))

        def compute(texts: Texts):
            data, at = texts.data.tobytes(), texts.starts.tolist()
            columns = zip(*(one(data[a:b]) for a, b in zip(at, at[1:])))
            return [pa.array(c, t) for c, t in zip(columns, kinds)]

        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        return compute

    return map_texts(docs, measure, FOUND, keep)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names, where, and how freely it can be used."""
    return find_licenses(load_table(spark, data_dir, "documents"), keep=["doc_id"]).select(
        "doc.doc_id", *[c.split()[0] for c in FOUND.split(", ")])
