"""Recognise licences in texts by their sentences.

Texts are split at line ends and after punctuation, each part is normalised
(lower case, no punctuation or comment marks, one spelling of "licence"), and
neighbouring parts are joined and looked up in ``SENTENCES``, since a sentence
may run over several lines and hold a colon or an abbreviation.  The identifiers found, in the order of the text, are matched
against ``RULES`` from the first to the last; a match uses up its sentences, so
a short rule only sees what longer ones have left.
"""

from __future__ import annotations

import re
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Known sentences in normalised form; <...> stands for one to twelve words.
SENTENCES = {
    "apache-2-under": "licensed under the apache license version 2 0",
    "apache-2-under-the-license": "licensed under the apache license version 2 0 the license",
    "apache-no-use-except": "you may not use this file except in compliance with the license",
    "apache-copy-at": "you may obtain a copy of the license at <url>",
    "apache-as-is": "unless required by applicable law or agreed to in writing software distributed under the license"
    " is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "apache-see": "see the license for the specific language governing permissions and limitations under the license",
    "mit-released": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and"
    " associated documentation files the software to deal in the software without restriction including without"
    " limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the"
    " software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or"
    " substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee"
    " is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-intro": "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions"
    " and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions"
    " and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of <holder> nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission",
    "gpl-3-work": "this work is licensed under the gnu general public license version 3",
    "gpl-3-program": "this program is licensed under the gnu general public license version 3",
    "gpl-2-program": "this program is licensed under the gnu general public license version 2",
    "gpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu"
    " general public license as published by the free software foundation either version 3 of the license or at"
    " your option any later version",
    "gpl-2-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu"
    " general public license as published by the free software foundation either"
    " version 2 of the license or at your option any later version",
    "lgpl-2-free": "this library is free software you can redistribute it and or modify it under the terms of the gnu"
    " library general public license as published by the free software foundation either"
    " version 2 of the license or at your option any later version",
    "lgpl-2-1-free": "this library is free software you can redistribute it and or modify it under the terms of the gnu"
    " lesser general public license as published by the free software foundation either"
    " version 2 1 of the license or at your option any later version",
    "lgpl-3-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu"
    " lesser general public license as published by the free software foundation either"
    " version 3 of the license or at your option any later version",
    "lgpl-3-library": "this library is free software you can redistribute it and or modify it under the terms of the gnu"
    " lesser general public license as published by the free software foundation either"
    " version 3 of the license or at your option any later version",
    "agpl-3-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu"
    " affero general public license as published by the free software foundation either"
    " version 3 of the license or at your option any later version",
    "gpl-2-free-only": "this program is free software you can redistribute it and or modify it under the terms of the gnu"
    " general public license version 2 as published by the free software foundation",
    "gpl-3-free-only": "this program is free software you can redistribute it and or modify it under the terms of the gnu"
    " general public license as published by the free software foundation version 3",
    "mpl-2-terms": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-nd": "licensed under cc by nd 4 0",
    "cc0": "licensed under cc0 1 0",
}

# Licences with the sentences that make them up, in order; longer rules first.
RULES = [
    ("Apache-2.0", ["apache-2-under-the-license", "apache-no-use-except", "apache-copy-at", "apache-as-is", "apache-see"]),
    ("BSD-3-Clause", ["bsd-intro", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-intro", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-2-under-the-license"]),
    ("Apache-2.0", ["apache-2-under"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("ISC", ["isc-grant"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-2.0-or-later", ["gpl-2-free"]),
    ("LGPL-2.0-or-later", ["lgpl-2-free"]),
    ("LGPL-2.1-or-later", ["lgpl-2-1-free"]),
    ("LGPL-3.0-or-later", ["lgpl-3-free"]),
    ("LGPL-3.0-or-later", ["lgpl-3-library"]),
    ("AGPL-3.0-or-later", ["agpl-3-free"]),
    ("GPL-3.0-only", ["gpl-3-free-only"]),
    ("GPL-2.0-only", ["gpl-2-free-only"]),
    ("GPL-3.0-only", ["gpl-3-work"]),
    ("GPL-3.0-only", ["gpl-3-program"]),
    ("GPL-2.0-only", ["gpl-2-program"]),
    ("MPL-2.0", ["mpl-2-terms"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-ND-4.0", ["cc-by-nd"]),
    ("CC0-1.0", ["cc0"]),
]

# Every known sentence has one of these words, so texts without them are passed over.
_CLUES = re.compile("licen[cs]e|permi|redistribut|contributors|copyright", re.IGNORECASE).search
_BREAK = re.compile(r"(?<=[.;:!?])\s+|\n")
_NO_WORD = re.compile(r"[\W_]+")
_MOST_PARTS = 16

_exact = {x: name for name, x in SENTENCES.items() if "<" not in x}
_open = [(re.compile(re.sub("<.*?>", r"\\S+(?: \\S+){0,11}", x)), name) for name, x in SENTENCES.items() if "<" in x]
_first_words = {x.split()[0] for x in SENTENCES.values()}


def normalise(sentence: str) -> str:
    return _NO_WORD.sub(" ", sentence).strip().lower().replace("licence", "license")


def _identify(parts: list[str]) -> tuple[str | None, int]:
    """The known sentence that ``parts`` begin with, and how many of them it takes up."""
    if parts[0].split()[0] not in _first_words:
        return None, 1
    joined = list(accumulate(parts, "{} {}".format))
    for count in range(len(joined), 0, -1):
        if name := _exact.get(joined[count - 1]):
            return name, count
    # <...> may stand for any words, so the fewest parts that fit are taken
    fits = ((name, count) for count, x in enumerate(joined, 1) for known, name in _open if known.fullmatch(x))
    return next(fits, (None, 1))


def licence_sentences(text: str | None) -> list[str]:
    """Identifiers of the known sentences in ``text``, in order.

    A sentence may run over up to ``_MOST_PARTS`` lines or parts between
    punctuation, and may begin or end at a line of its own without a full stop.
    """
    found, at = [], 0
    if not text or not _CLUES(text):
        return found
    parts = [x for x in map(normalise, _BREAK.split(text)) if x]
    while at < len(parts):
        name, count = _identify(parts[at : at + _MOST_PARTS])
        at += count
        if name:
            found.append(name)
    return found


def match_rules(sentences: list[str]) -> list[str]:
    """Licences whose sentences occur in order, by their first sentence's place."""
    left, found = list(enumerate(sentences)), []
    for licence, rule in RULES:
        while True:
            used, wanted = [], iter(rule)
            name = next(wanted)
            for place, sentence in left:
                if sentence == name:
                    used.append(place)
                    if (name := next(wanted, None)) is None:
                        break
            if name is not None:
                break
            found.append((used[0], licence))
            left = [x for x in left if x[0] not in used]
    return list(dict.fromkeys(licence for _, licence in sorted(found)))


def find_licences(texts: Column) -> Column:
    """``licences`` and ``sentences`` (arrays) of each text; both empty for a null text or one without any."""

    @F.arrow_udf("licences array<string>, sentences array<string>")
    def scan(column: pa.Array) -> pa.Array:
        sentences = [licence_sentences(x.as_py()) for x in column]
        known = {x: match_rules(list(x)) for x in set(map(tuple, sentences))}
        kind = pa.list_(pa.string())
        columns = [pa.array([known[tuple(x)] for x in sentences], kind), pa.array(sentences, kind)]
        return pa.StructArray.from_arrays(columns, ["licences", "sentences"])

    return scan(texts.cast("string"))
