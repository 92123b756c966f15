"""Licences that documents name or quote, recognised sentence by sentence.

Each sentence is normalised to its words in lower case, and known licence sentences are
looked up in it. The identifiers found, in text order, are matched against ordered rules: the
first rule whose sequence occurs claims those sentences, so complete licence texts come
before short notices, and licences with more clauses before those with fewer.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from commodex.llm.texts import map_texts, read_table, words_of

# Known sentences by identifier, as patterns over normalised words. A group named v is a
# version and becomes part of the identifier.
UNDER = r"under (?:the |an? )?(?:terms (?:and conditions )?of (?:the |an? )?)?"
VERSION = r"(?: version| v)? v?(?P<v>\d(?: \d(?!\d))?)(?!\d)"
SENTENCES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                 r"documentation files",
    "mit-notice": r"the above copyright notice and this permission notice(?: including the next paragraph)? shall be included "
                  r"in all copies or substantial portions of the software",
    "software-as-is": r"the software is provided as is without warranty of any kind",
    "mit-named": UNDER + r"mit licen[sc]e|^(?:the )?mit licen[sc]e",
    "isc-grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is "
                 r"hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-as-is": r"the software is provided as is and \w+(?: \w+)? disclaims all warranties",
    "isc-named": UNDER + r"isc licen[sc]e",
    "bsd-redistribution": r"redistribution and use in source and binary forms with or without modification are permitted "
                          r"provided that the following conditions are met",
    "bsd-source": r"redistributions of source code must retain the above copyright notice this list of conditions and the "
                  r"following disclaimer",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
                  r"following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorsement": r"neither the names? of .{1,200} may be used to endorse or promote products derived from this software",
    "bsd-as-is": r"this software is provided by .{1,100} as is and any express or implied warranties",
    "bsd-named-{v}": UNDER + r"(?:new |simplified )?bsd (?P<v>[023]) clause",
    "apache-named-{v}": r"apache licen[sc]e" + VERSION,
    "apache-compliance": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at",
    "mpl-{v}": r"mozilla public licen[sc]e" + VERSION,
    "epl-{v}": r"eclipse public licen[sc]e" + VERSION,
    "boost-{v}": r"boost software licen[sc]e" + VERSION,
    "boost-grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
                   r"and accompanying documentation covered by this license",
    "zlib-as-is": r"this software is provided as is without any express or implied warranty",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial applications and "
                  r"to alter it and redistribute it freely",
    "zlib-named": UNDER + r"zlib licen[sc]e",
    "cc0": r"cc0(?: 1 0)?|creative commons zero",
    "cc-{v}": r"(?:cc|creative commons)(?: licen[sc]e)? (?P<v>(?:(?:attribution|non ?commercial|share ?alike|no ?deriv(?:ative)?s|"
              r"by|nc|sa|nd) )+\d \d)",
    "public-domain": r"released into the public domain",
    "all-rights-reserved": r"all rights reserved",
    "copyright": r"copyright (?:c )?\d{4}",
}
# The GNU licences share their wording.
for short, long in [("gpl", "general"), ("lgpl", "(?:lesser|library) general"), ("agpl", "affero general")]:
    gnu = f"gnu {long} public licen[sc]e"
    SENTENCES |= {
        f"{short}-or-later-{{v}}": gnu + r" as published by the free software foundation either version (?P<v>\d(?: \d)?) of the "
                                   r"license or at your option any later version|" + gnu + r" v(?P<v2>\d) or later",
        f"{short}-named-{{v}}": gnu + VERSION,
        f"{short}-{{v}}-named": r"version (?P<v>\d(?: \d)?) of the " + gnu,
    }
# In order; {v} stands for the version that the sentences name.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "software-as-is"]),
    ("ISC", ["isc-grant", "isc-as-is"]),
    ("BSD-3-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary", "bsd-endorsement", "bsd-as-is"]),
    ("BSD-2-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary", "bsd-as-is"]),
    ("Zlib", ["zlib-as-is", "zlib-grant"]),
    ("Apache-{v}", ["apache-named-{v}", "apache-compliance", "apache-copy"]),
    ("Apache-{v}", ["apache-named-{v}"]),
    *[(f"{short.upper()}-{{v}}-{kind}", [name]) for short in ("gpl", "lgpl", "agpl")
      for kind, name in [("or-later", f"{short}-or-later-{{v}}"), ("only", f"{short}-named-{{v}}"), ("only", f"{short}-{{v}}-named")]],
    ("MPL-{v}", ["mpl-{v}"]),
    ("EPL-{v}", ["epl-{v}"]),
    ("BSL-{v}", ["boost-{v}"]),
    ("BSL-1.0", ["boost-grant"]),
    ("CC0-1.0", ["cc0"]),
    ("CC-{v}", ["cc-{v}"]),
    ("BSD-{v}-Clause", ["bsd-named-{v}"]),
    ("MIT", ["mit-named"]),
    ("MIT", ["mit-grant"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-named"]),
    ("Zlib", ["zlib-named"]),
    ("Unlicense", ["public-domain"]),
    ("{v}", ["spdx-{v}"]),
    ("proprietary", ["all-rights-reserved"]),
]
NOTICES = {"copyright"}  # may stand between the sentences of a licence
# Licence names that are written out, and their short forms.
CC_TERMS = [("attribution", "by"), (r"non ?commercial", "nc"), (r"share ?alike", "sa"), (r"no ?deriv(?:ative)?s", "nd")]
# A word, or its beginning, of every known sentence; texts without any need no splitting. Each
# is a single word, since line breaks and comment signs can stand between two.
ANCHOR = re.compile(rb"licen[sc]e|copyright|permi|rights|redistribut|warrant|endorse|provided|domain|commons|"
                    rb"(?<![a-z0-9])cc0?(?![a-z0-9])", re.IGNORECASE)
# Not after the v of "v. 2.0"; clauses after colons and semicolons belong to their sentence.
SENTENCE_END = re.compile(rb"(?<![^a-zA-Z][vV])[.!?]+(?=\s|$)|\n\s*\n")
# Tags name licences by their identifiers, joined by OR and AND.
SPDX_TAG = re.compile(rb"SPDX-License-Identifier:?\s*\(?([A-Za-z0-9.+-]+(?:[ \t)(]+(?:OR|AND|WITH)[ \t(]+[A-Za-z0-9.+-]+)*)")
PATTERNS = [(name, re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])")) for name, pattern in SENTENCES.items()]


def version_of(name: str, words: str) -> str:
    """A version as licence identifiers write it: ``2 0`` as 2.0, ``by sa 4 0`` as BY-SA-4.0."""
    if name.startswith("cc-"):
        for long, short in CC_TERMS:
            words = re.sub(long, short, words)
        *terms, major, minor = words.split()
        return f"{'-'.join(terms)}-{major}.{minor}".upper()
    whole = name.split("-")[0] in ("gpl", "lgpl", "agpl", "mpl", "epl", "boost", "apache") and " " not in words
    return f"{words}.0" if whole else words.replace(" ", ".")


def sentence_ids(text: bytes) -> list[tuple[str, str]]:
    """(identifier, version) of the known sentences of a text, in order."""
    found = []
    for sentence in SENTENCE_END.split(text) if ANCHOR.search(text) else []:
        if not ANCHOR.search(sentence):
            continue
        for tag in SPDX_TAG.finditer(sentence):
            found += [("spdx-{v}", name.decode().rstrip(".")) for name in re.split(rb"[ \t()]+(?:OR|AND|WITH)[ \t(]+", tag[1])]
        words, known = b" ".join(words_of(SPDX_TAG.sub(b" ", sentence))).decode("utf-8", "replace"), []
        for name, pattern in PATTERNS:
            for match in pattern.finditer(words):
                if all(match.end() <= start or end <= match.start() for start, end, _, _ in known):
                    version = next((v for v in match.groups() if v), "")
                    known.append((*match.span(), name, version_of(name, version) if version else ""))
        found += [(name, version) for _, _, name, version in sorted(known)]
    return found


def licences_of(sentences: list[tuple[str, str]]) -> list[str]:
    """The licences whose rules the sentences fulfil, in text order, each once."""
    left, claimed = [s for s in enumerate(sentences) if s[1][0] not in NOTICES], []
    for licence, sequence in RULES:
        start = 0
        while start + len(sequence) <= len(left):
            part = left[start:start + len(sequence)]
            if [name for _, (name, _) in part] == sequence:
                version = next((v for _, (_, v) in part if v), "")
                claimed.append((part[0][0], licence.replace("{v}", version)))
                del left[start:start + len(sequence)]
            else:
                start += 1
    return list(dict.fromkeys(licence for _, licence in sorted(claimed)))


def scan_licences(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``licences`` and ``sentences``, the identifiers of known sentences.

    Both are in text order, and empty for null texts and texts without licence sentences.
    Columns of these names are replaced.
    """
    def scan(texts):
        found = [sentence_ids(t) for t in texts]
        return [[licences_of(f) for f in found], [[name.replace("{v}", v) for name, v in f] for f in found]]

    return map_texts(docs, lambda: scan, "licences array<string>, sentences array<string>", keep=keep)


def run_licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document of the folder."""
    return scan_licences(read_table(spark, folder, "documents"), keep=["doc_id"])
