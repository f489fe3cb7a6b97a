"""Licence recognition by sentences.

Texts are cut into sentences and normalised.  A table maps normalised sentences to identifiers of
known licence sentences; a document thus becomes a short sequence of identifiers.  Ordered rules,
full texts before short references, then match runs of that sequence and name the licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_UNDER = r"(released|licen[cs]ed|distributed|available) under (the |an? )?(terms of (the )?)?"
_MODIFY = r"redistribute it and or modify it under the terms of the "
_GNU = {
    "gpl": r"(gnu )?(general public licen[cs]e|gpl)",
    "lgpl": r"(gnu )?((lesser|library) general public licen[cs]e|lgpl)",
    "agpl": r"(gnu )?(affero general public licen[cs]e|agpl)",
}
_VERSIONS = {"2.1": "2 1", "2.0": "2( 0)?", "3.0": "3( 0)?"}

#: Known sentences: identifier, and a pattern for the whole normalised sentence.
SENTENCES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software.*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies.*",
    "as-is": r"(the|this) software is provided (by .* )?as is .*",
    "no-liability": r"in no event shall .* be liable for any .*",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted.*",
    "bsd-source": r"(1 )?redistributions of source code must retain the above copyright notice.*",
    "bsd-binary": r"(2 )?redistributions in binary form must reproduce the above copyright notice.*",
    "bsd-endorse": r"(3 )?neither the name of .* may be used to endorse or promote products.*",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted.*",
    "mit-name": rf".*{_UNDER}mit licen[cs]e( .*)?",
    "bsd-name": rf".*{_UNDER}((new|modified|revised|simplified|[234] clause) )?bsd ([234] clause )?(style )?licen[cs]e( .*)?",
    "apache-name": rf".*{_UNDER}apache (software )?licen[cs]e( version)? v?2( 0)?( .*)?",
    **{f"{kind}-{v}": rf".*{_UNDER}{name}( version)? ?v?{number}( .*)?" for kind, name in _GNU.items() for v, number in _VERSIONS.items()},
    **{f"{kind}-notice-{v}": rf".*{_MODIFY}{name} .*version {number} .*any later version.*" for kind, name in _GNU.items() for v, number in _VERSIONS.items()},
    **{f"{kind}-redistribute": rf".*{_MODIFY}{name}( .*)?" for kind, name in _GNU.items()},
    **{f"gnu-either-{v}": rf"either version {number} of the licen[cs]e.*" for v, number in _VERSIONS.items()},
    "mpl-2": r".*subject to the terms of the mozilla public licen[cs]e v 2 0.*",
    "cc-by": r".*under (a |the )?(cc by|creative commons attribution) (4 0|3 0)( .*)?",
    "cc-by-sa": r".*under (a |the )?(cc by sa|creative commons attribution share ?alike) (4 0|3 0)( .*)?",
    "cc-by-nc": r".*under (a |the )?(cc by nc|creative commons attribution non ?commercial) (4 0|3 0)( .*)?",
    "cc-by-nd": r".*under (a |the )?(cc by nd|creative commons attribution no ?deriv\w*) (4 0|3 0)( .*)?",
    "cc0": r".*(under|dedicated to the public domain by) cc0.*",
    "reserved": r"(copyright .* )?all rights reserved",
}

#: Ordered rules: a licence and the sentences that must follow each other; other sentences may stand between.
RULES = [
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    *((f"{kind.upper()}-{v}-or-later", (f"{kind}-notice-{v}",)) for kind in _GNU for v in _VERSIONS),
    *((f"{kind.upper()}-{v}-or-later", (f"{kind}-redistribute", f"gnu-either-{v}")) for kind in _GNU for v in _VERSIONS),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-name",)),
    *((f"{kind.upper()}-{v}", (f"{kind}-{v}",)) for kind in _GNU for v in _VERSIONS),
    *((kind.upper(), (f"{kind}-redistribute",)) for kind in _GNU),
    ("MPL-2.0", ("mpl-2",)),
    ("MIT", ("mit-name",)),
    ("MIT", ("mit-grant",)),
    ("BSD", ("bsd-name",)),
    ("CC-BY-NC", ("cc-by-nc",)),
    ("CC-BY-SA", ("cc-by-sa",)),
    ("CC-BY-ND", ("cc-by-nd",)),
    ("CC-BY", ("cc-by",)),
    ("CC0-1.0", ("cc0",)),
    ("all-rights-reserved", ("reserved",)),
]

#: Each known sentence holds one of these words, so other sentences need no look.
_CUE = r"(?i)licen[cs]e|\b[al]?gpl|permission|copyright|redistribut|software\W+is\W+provided|be\W+liable|endorse|all\W+rights\W+reserved|\bcc0\b|under\W+((a|the)\W+)?(cc[ -]by|creative\W+commons)|mozilla\W+public"
_KNOWN = re.compile("|".join(f"(?P<s{i}>{pattern})" for i, pattern in enumerate(SENTENCES.values())))
_NAMES = list(SENTENCES)
#: A sentence ends at its mark or at an empty line, which may hold comment marks; "v." is no end, nor is the colon of an SPDX tag.
_BREAK = re.compile(r"(?<=[.!?;:])(?<![ ,(]v\.)(?<!-Identifier:)\s+|\n[^\S\n]*(?:[*#/]+[^\S\n]*)?(?=\n)")
#: A tag holds identifiers joined by OR and AND; an exception follows WITH.
_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[^\S\n]*({_ID}(?:[^\S\n]+(?:OR|AND|WITH)[^\S\n]+{_ID})*)")
_JOINT = re.compile(r"\)*\s+WITH\s+\S+|\s+(?:OR|AND)\s+")
_MARKS = re.compile(r"[^a-z0-9]+")


def sentence_ids(text: str) -> list[tuple[int, str]]:
    """Number and identifier of every known licence sentence of a text.

    Sentences may be wrapped.  A notice without a full stop can also be a single line among others.
    """
    cue, found = re.compile(_CUE), []
    for number, sentence in enumerate(_BREAK.split(text)):
        if cue.search(sentence):
            lines = [line for line in sentence.split("\n") if cue.search(line)] if "\n" in sentence.strip() else []
            known = [_KNOWN.fullmatch(_MARKS.sub(" ", part.lower()).strip()) for part in (sentence, *lines)]
            found += [(number, f"spdx {name}") for tag in _SPDX.findall(sentence) for part in _JOINT.split(tag) if (name := part.strip(" ().").removesuffix("-"))]
            found += [(number, name) for name in dict.fromkeys(_NAMES[int(k.lastgroup[1:])] for k in known if k)]
    return found


def match_rules(ids: list[tuple[int, str]]) -> list[tuple[str, int, int]]:
    """Licence, first sentence and number of times, by the first rule that each sentence fits."""
    left, found = list(ids), {}
    tags = dict.fromkeys(name for _, name in ids if name.startswith("spdx "))
    for licence, wanted in [*((name.removeprefix("spdx "), (name,)) for name in tags), *RULES]:
        while True:
            rows, at = [], 0
            for i, (_, name) in enumerate(left):
                if at < len(wanted) and name == wanted[at]:
                    rows.append(i)
                    at += 1
            if at < len(wanted):
                break
            first, times = found.get(licence, (left[rows[0]][0], 0))
            found[licence] = (min(first, left[rows[0]][0]), times + 1)
            taken = set(rows)
            left = [x for i, x in enumerate(left) if i not in taken]
    return sorted(((k, first, n) for k, (first, n) in found.items()), key=lambda x: x[1:])


def recognise_licences(docs: DataFrame) -> DataFrame:
    """One row per document and licence: doc_id, licence, first_sentence (from 0) and n_matches.

    Whole texts are searched.  Null and empty texts and texts without a known sentence give no row;
    repeated rows give repeated results.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = batch.filter(pc.fill_null(pc.match_substring_regex(batch.column("text"), _CUE), False))
            rows = [(doc, *match) for doc, text in zip(hits.column("doc_id").to_pylist(), hits.column("text")) for match in match_rules(sentence_ids(text.as_py()))]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.record_batch([pa.array(columns[0], batch.schema.field("doc_id").type), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64())], ["doc_id", "licence", "first_sentence", "n_matches"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, licence string, first_sentence long, n_matches long")
