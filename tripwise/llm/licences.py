"""Recognising software and content licences by their sentences.

Texts are cut into sentences and normalised. Known licence sentences have
identifiers, and rules say which sequences of identifiers make up which
licence. Rules are tried in order, the most specific first, and each sentence
serves one match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: What stands before the name of a licence in a notice, and before that if it is none.
_UNDER = re.compile(
    r"\b(?:released|licen[cs]ed|available|distributed|published|provided|subject to the terms)"
    r" (?:under|of) (?:the )?(?:terms of )?(?:the |an? )?"
)
_NOT = re.compile(r"\b(?:not|never|isnt|arent|cannot)\b")
_MORE = r"(?:[ ,(:].*)?"
#: A version, after the words that may stand before it.
_VERSION = r"(?:,?[ -]?(?:version |v\.? ?)?(?P<v>\d+(?:\.\d+)?))"
_CC = r"(?:cc|creative commons)[ -](?:by|attribution)"
_NC, _SA, _ND = r"[ -](?:nc|non-?commercial)", r"[ -](?:sa|share ?alike)", r"[ -](?:nd|no ?deriv(?:ative)?s)"

#: Names of licences that also stand alone, such as in a title. All patterns are over normalised text (lower case, single
#: blanks, no quotes), by the identifier of the sentence; the first one counts, and a group named v is the licence's version.
TITLES = {
    "cc0": rf"(?:cc0|creative commons zero){_VERSION}?(?: universal)?{_MORE}",
    "cc-by-nc-sa": rf"{_CC}{_NC}{_SA}{_VERSION}?{_MORE}",
    "cc-by-nc-nd": rf"{_CC}{_NC}{_ND}{_VERSION}?{_MORE}",
    "cc-by-nc": rf"{_CC}{_NC}{_VERSION}?{_MORE}",
    "cc-by-sa": rf"{_CC}{_SA}{_VERSION}?{_MORE}",
    "cc-by-nd": rf"{_CC}{_ND}{_VERSION}?{_MORE}",
    "cc-by": rf"{_CC}{_VERSION}?{_MORE}",
}

#: What follows "licensed under the" and the like.
NOTICES = {
    "mit-or-apache": rf"(?:either |both )?(?:of )?(?:the )?(?:mit(?: licen[cs]e)? ?(?:/|or|and) ?(?:the )?apache.*"
    r"|apache(?:[ -]licen[cs]e)?(?:,?[ -](?:version |v)?2(?:\.0)?)?(?: licen[cs]e)? ?(?:/|or|and) ?(?:the )?mit\b.*)",
    "apache-by": rf"apache(?= licen[cs]e| software licen[cs]e|[ -]v?\d)(?: software)?(?: licen[cs]e)?{_VERSION}?{_MORE}",
    "agpl-by": rf"(?:gnu )?(?:agpl|affero general public licen[cs]e){_VERSION}?{_MORE}",
    "lgpl-by": rf"(?:gnu )?(?:lgpl|(?:lesser|library) general public licen[cs]e){_VERSION}?{_MORE}",
    "gpl-by": rf"(?:gnu )?(?:gpl|general public licen[cs]e){_VERSION}?{_MORE}",
    "mit-by": rf"(?:mit|expat)(?: licen[cs]e{_MORE}| ?[,(].*)?",
    "isc-by": rf"isc licen[cs]e{_MORE}",
    "bsd-3-by": rf"(?:bsd[ -]3-clause|3-clause bsd|(?:new|modified|revised) bsd)(?: licen[cs]e)?{_MORE}",
    "bsd-2-by": rf"(?:bsd[ -]2-clause|2-clause bsd|simplified bsd)(?: licen[cs]e)?{_MORE}",
    "mpl": rf"mozilla public licen[cs]e{_VERSION}?{_MORE}",
    **TITLES,
}

#: Whole sentences of licences.
SENTENCES = {
    "apache-title": r"apache licen[cs]e,? version (?P<v>\d+(?:\.\d+)?), january 2004.*",
    "apache-use": r"you may not use this file except in compliance with the licen[cs]e",
    "apache-asis": r"unless required by applicable law or agreed to in writing, software distributed .* as is basis.*",
    "agpl-free": r".*under the terms of the gnu affero general public licen[cs]e(?:.*?\bversion (?P<v>\d+(?:\.\d+)?))?.*",
    "gpl-free": r".*you can redistribute it and/or modify it under the terms of the gnu general public licen[cs]e(?:.*?\bversion (?P<v>\d+(?:\.\d+)?))?.*",
    "gpl-version": r"either version (?P<v>\d+(?:\.\d+)?) of the licen[cs]e, or (?:\(at your option\) )?any later version",
    "lgpl-free": r".*under the terms of the gnu (?:lesser|library) general public licen[cs]e(?:.*?\bversion (?P<v>\d+(?:\.\d+)?))?.*",
    "mit-grant": r"permission is hereby granted, free of charge, to any person obtaining a copy of this software.*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies.*",
    "isc-grant": r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted.*",
    "bsd-grant": r"redistribution and use in source and binary forms, with or without modification, are permitted.*",
    "bsd-endorse": r".*may be used to endorse or promote products derived from this software.*",
    "asis": r"(?:the|this) software is provided (?:by .* )?as is.*",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "cc0-waiver": r"to the extent possible under law, .* waived all copyright and related or neighbou?ring rights.*",
    "spdx": r".*spdx-licen[cs]e-identifier: (?P<v>[\w.+-]+)",
    **TITLES,
}

#: Licences by the sentences that make them up, tried from the top.
RULES = (
    ("Apache-2.0 OR MIT", ("mit-or-apache",)),
    ("Apache", ("apache-by", "apache-use", "apache-asis")),
    ("Apache", ("apache-title",)),
    ("Apache", ("apache-by",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-endorse", "asis")),
    ("BSD-2-Clause", ("bsd-grant", "asis")),
    ("BSD-3-Clause", ("bsd-3-by",)),
    ("BSD-2-Clause", ("bsd-2-by",)),
    ("MIT", ("mit-grant", "mit-notice", "asis")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-by",)),
    ("ISC", ("isc-grant", "asis")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-by",)),
    ("AGPL", ("agpl-free", "gpl-version")),
    ("AGPL", ("agpl-free",)),
    ("AGPL", ("agpl-by",)),
    ("LGPL", ("lgpl-free", "gpl-version")),
    ("LGPL", ("lgpl-free",)),
    ("LGPL", ("lgpl-by",)),
    ("GPL", ("gpl-free", "gpl-version")),
    ("GPL", ("gpl-free",)),
    ("GPL", ("gpl-by",)),
    ("Unlicense", ("unlicense",)),
    ("CC0", ("cc0",)),
    ("CC0", ("cc0-waiver",)),
    ("CC-BY-NC-SA", ("cc-by-nc-sa",)),
    ("CC-BY-NC-ND", ("cc-by-nc-nd",)),
    ("CC-BY-NC", ("cc-by-nc",)),
    ("CC-BY-SA", ("cc-by-sa",)),
    ("CC-BY-ND", ("cc-by-nd",)),
    ("CC-BY", ("cc-by",)),
    ("MPL", ("mpl",)),
    ("", ("spdx",)),
)
#: Sentences of one licence may have so many others between them.
GAP = 4

_CUE = re.compile(r"licen[cs]e|permission|redistribut|warrant|as is|endorse|copies|creative commons|public domain|waived| under |\bcc[0 -]", re.I)
_END = re.compile(r"(?<=[.;!?:])(?<!dentifier:)\s+|\n[\s*#/;>-]*\n|\n(?=[A-Z0-9])")
#: Line breaks within a licence's name or within capitals, where a capital begins no sentence.
_WRAPPED = re.compile(
    r"(?<=GNU|MIT) *\n(?=(?:Lesser|Library|General|Licen[cs]e)\b)|(?<=Lesser|Public|Apache|Affero) *\n(?=(?:General|Licen[cs]e)\b)"
    r"|(?<=General|Library) *\n(?=(?:General|Public)\b)|(?<=[A-Z]{2}) *\n(?=[A-Z]{2})(?!TH(?:E|IS) SOFTWARE)"
)
_WORD = re.compile(r"[^\W\d_]{2}")
_NOTICES, _SENTENCES = ({name: re.compile(p) for name, p in known.items()} for known in (NOTICES, SENTENCES))


class Known(NamedTuple):
    """A licence sentence: its place among all sentences, identifier and version."""

    place: int
    name: str
    version: str


def normalised(sentence: str) -> str:
    """Lower case, without comment marks and quotes, blanks single, no full stop at the end."""
    plain = re.sub(r"^[\s*#/;>-]+", "", sentence, flags=re.M)
    return " ".join(re.sub(r"[\"'“”‘’`]", "", plain).lower().split()).rstrip(" .;!:")


def known_sentences(text: str) -> list[Known]:
    """The licence sentences of ``text`` in order; numbers of list items are no sentences."""
    found = []
    for place, sentence in enumerate(s for s in _END.split(_WRAPPED.sub(" ", text)) if _WORD.search(s)):
        if _CUE.search(sentence):
            if match := recognised(normalised(sentence)):
                name, version = match
                as_written = re.search(re.escape(version), sentence, re.I)
                found.append(Known(place, name, as_written[0] if as_written else version))
    return found


def recognised(plain: str) -> tuple[str, str] | None:
    """The identifier and version of a normalised sentence, if it is a known one."""
    negated = _NOT.search(plain)
    places = [u.end() for u in _UNDER.finditer(plain, 0, negated.start() if negated else len(plain))]
    for patterns, starts in ((_SENTENCES, [0]), (_NOTICES, places)):
        for name, pattern in patterns.items():
            for start in starts:
                if match := pattern.fullmatch(plain, start):
                    return name, match.groupdict().get("v") or ""
    return None


def licences(text: str | None) -> list[str]:
    """The licences that ``text`` names or contains, in order of their first sentence, each once."""
    return licences_of(known_sentences(text or ""))


def licences_of(sentences: list[Known]) -> list[str]:
    left, matched = sentences, []
    for licence, names in RULES:
        while chain := _chain(left, names):
            version = next((s.version for s in chain if s.version), "")
            matched.append((chain[0].place, "-".join(p for p in (licence, version) if p)))
            left = [s for s in left if s not in chain]
    return list(dict.fromkeys(name for _, name in sorted(matched)))


def _chain(sentences: list[Known], names: tuple[str, ...]) -> list[Known]:
    """The first sentences that follow ``names`` in order without too large a gap."""
    for i, first in enumerate(sentences):
        if first.name == names[0]:
            chain = [first]
            for sentence in sentences[i + 1 :]:
                if len(chain) == len(names) or sentence.place - chain[-1].place > GAP + 1:
                    break
                if sentence.name == names[len(chain)]:
                    chain.append(sentence)
            if len(chain) == len(names):
                return chain
    return []


def scan_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, licences, sentences) of every row of ``docs`` (doc_id, text).

    ``sentences`` lists the identifiers of the licence sentences found, also of
    those that complete no rule. Null and empty texts have neither.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = pa.list_(pa.string())
        for batch in batches:
            found = [known_sentences(t) if t and _CUE.search(t) else [] for t in batch.column("text").to_pylist()]
            named = pa.array([licences_of(own) for own in found], strings)
            known = pa.array([[s.name for s in own] for own in found], strings)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), named, known], ["doc_id", "licences", "sentences"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scanned, f"doc_id {kind}, licences array<string>, sentences array<string>"
    )


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The licences of every document."""
    return scan_licences(spark.read.parquet(f"{tables}/documents.parquet"))
