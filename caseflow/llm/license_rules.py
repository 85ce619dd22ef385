"""Recognise licences by their sentences.

Known sentences are found in a text however it breaks, indents or comments its
lines. The sequence of their identifiers is then matched against ordered rules:
a licence is there when its sentences follow one another, other known sentences
between them or not.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.work_tables import unused_name
from caseflow.sources.tables import read_table

#: Licence identifiers and the names by which a sentence may refer to them.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "MIT": ("MIT License", "MIT licence", "terms of the MIT License", "MIT"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0", "GPLv2", "GPL-2.0-only"),
    "GPL-2.0-or-later": ("GPL-2.0-or-later", "GPL-2.0+"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0", "GPLv3", "GPL-3.0-only"),
    "GPL-3.0-or-later": ("GPL-3.0-or-later", "GPL-3.0+"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL-2.1", "LGPLv2.1", "LGPL-2.1-only"),
    "LGPL-2.1-or-later": ("LGPL-2.1-or-later", "LGPL-2.1+"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3", "LGPL-3.0-only"),
    "LGPL-3.0-or-later": ("LGPL-3.0-or-later", "LGPL-3.0+"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3", "AGPL-3.0-only"),
    "AGPL-3.0-or-later": ("AGPL-3.0-or-later", "AGPL-3.0+"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "BSD-3-Clause"),
    "ISC": ("ISC License", "ISC"),
    "Zlib": ("zlib License", "Zlib"),
    "BSL-1.0": ("Boost Software License 1.0", "Boost Software License, Version 1.0", "BSL-1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "EPL-2.0"),
    "Unlicense": ("The Unlicense", "Unlicense"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "CC0-1.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"),
}
#: Ways to begin a sentence that refers to a licence by name.
OPENINGS = (
    "Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under", "This software is licensed under",
    "This file is licensed under", "This program is licensed under", "This project is licensed under", "SPDX-License-Identifier:",
)
#: Sentences of full licence texts and file headers. A slot {} takes any few words, such as a name.
SENTENCES = {
    "grant:mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "notice:mit": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "grant:isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "grant:bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "source:bsd": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "binary:bsd": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "names:bsd": "Neither the name of {} nor the names of {} may be used to endorse or promote products derived from this software without specific prior written permission.",
    "comply:apache": "you may not use this file except in compliance with the License.",
    "copy:apache": "You may obtain a copy of the License at",
    "share:gpl2": "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
    "share:gpl3": "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "share:lgpl2.1": "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
    "share:lgpl3": "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "share:agpl3": "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "subject:mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "terms:epl": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "free:unlicense": "This is free and unencumbered software released into the public domain.",
    "origin:zlib": "The origin of this software must not be misrepresented; you must not claim that you wrote the original software.",
    "grant:boost": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
}
#: Licences whose sentences must come in this order. An earlier rule takes the place of later ones it is listed to cover.
RULES = (
    ("BSD-3-Clause", ("grant:bsd", "source:bsd", "binary:bsd", "names:bsd"), ("BSD-2-Clause",)),
    ("BSD-2-Clause", ("grant:bsd", "source:bsd", "binary:bsd"), ()),
    ("MIT", ("grant:mit", "notice:mit"), ()),
    ("ISC", ("grant:isc",), ()),
    ("Apache-2.0", ("comply:apache", "copy:apache"), ()),
    ("GPL-2.0-or-later", ("share:gpl2",), ()),
    ("GPL-3.0-or-later", ("share:gpl3",), ()),
    ("LGPL-2.1-or-later", ("share:lgpl2.1",), ()),
    ("LGPL-3.0-or-later", ("share:lgpl3",), ()),
    ("AGPL-3.0-or-later", ("share:agpl3",), ()),
    ("MPL-2.0", ("subject:mpl",), ()),
    ("EPL-2.0", ("terms:epl",), ()),
    ("Unlicense", ("free:unlicense",), ()),
    ("Zlib", ("origin:zlib",), ()),
    ("BSL-1.0", ("grant:boost",), ()),
    *((name, (f"named:{name}",), ()) for name in NAMES),
)

_SPEAKS_OF_LICENCES = r"(?i)licen[cs]|permi(?:ssion|tted)|copyright|redistribut|spdx|endorse"
#: Sentences end at a stop before a blank, a blank line or a line break before a capital or a list mark, and before a known opening.
_BREAK = r"(?<=[.:;!?])\s+|\n\s*\n|\n(?=\s*[\p{Lu}*\d])|\s+(?=(?:" + "|".join(re.escape(o) for o in OPENINGS) + r")\b)"


#: What may stand between two words of a known sentence: blanks, line breaks, comment marks, quotes and stops.
_GAP = "[^a-z0-9]{1,80}+"


def _plain(sentence: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def plain(sentence: Column) -> Column:
    """Lower-case letters and digits, with single blanks for all else."""
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def _pattern(sentence: str, gap: str = _GAP) -> str:
    """A pattern for a sentence; the words around a slot stand alone."""
    parts = [_plain(part).replace(" ", gap) for part in sentence.split("{}")]
    return r"\b(?s:.{1,120}?)\b".join(parts)


def _any_of(sentences: Iterable[str]) -> str:
    """A pattern for any of the sentences, longer ones first."""
    return "(?:" + "|".join(_pattern(s) for s in sorted(sentences, key=len, reverse=True)) + ")"


def _known() -> str:
    """A pattern for all known sentences.

    An opening counts as it is written in OPENINGS, or in any case where a
    sentence begins, so that "not licensed under" is none. The name after it
    must end the sentence or the line.
    """
    begins = r"(?:(?<=(?:\A|[.:;!?]\s|\n\s?\n)[^a-z0-9]{0,9})|(?<=\n[^a-z0-9]{0,9})(?=(?-i:[A-Z])))"
    as_written = "(?-i:" + "|".join(re.sub("[^A-Za-z0-9]+", "[^A-Za-z0-9]{1,80}+", o.rstrip(":")) for o in OPENINGS) + ")"
    ends = rf"(?=[^a-z0-9\n]*(?:\n|\z)|[^a-z0-9\s]*[.:;!?][^a-z0-9\s]*\s|\s+{as_written})"
    named = f"(?:{as_written}|{begins}{_any_of(OPENINGS)}){_GAP}(?:(?:the|a){_GAP})?{_any_of(n for called in NAMES.values() for n in called)}{ends}"
    return f"(?i)(?<![a-z0-9])(?:{_any_of(SENTENCES.values())}(?![a-z0-9])|{named})"


def known_sentences() -> dict[str, str]:
    """Identifiers of the known sentences without slots by their normalised text."""
    listed = {_plain(text): key for key, text in SENTENCES.items() if "{}" not in text}
    for name, called in NAMES.items():
        for opening in OPENINGS:
            for one in called:
                listed |= {_plain(f"{opening} {the}{one}"): f"named:{name}" for the in ("", "the ", "a ")}
    return listed


def _identifier(sentence: Column, listed: Column) -> Column:
    """The identifier of a known sentence, given as :func:`plain` text."""
    slotted = [F.when(sentence.rlike(f"^{_pattern(text, ' ')}$"), F.lit(key)) for key, text in SENTENCES.items() if "{}" in text]
    return F.coalesce(F.try_element_at(listed, sentence), *slotted)


def _in_order(sentences: str, order: tuple[str, ...]) -> Column:
    """Whether the identifiers come one after another, in one pass over the list however long it is."""
    if len(order) == 1:
        return F.array_contains(sentences, order[0])
    wanted = F.array(*map(F.lit, order))
    step = lambda met, s: met + F.when(F.get(wanted, met) == s, 1).otherwise(0)
    return F.aggregate(sentences, F.lit(0), step) == len(order)


def recognise(docs: DataFrame) -> DataFrame:
    """Add ``licenses``, ``sentences`` and ``unknown`` to ``docs``, which has a column ``text``.

    licenses lists the licences found; sentences the identifiers of known
    sentences in reading order; unknown counts sentences that name a licence
    or permission but are not known. Texts without any, null and empty ones
    included, get empty lists and 0. Existing columns of these names are replaced.
    """
    listed, known = known_sentences(), F.lit(_known())
    lookup = F.create_map(*(F.lit(x) for pair in listed.items() for x in pair))
    none = F.array().cast("array<string>")
    speaks = F.col("text").rlike(_SPEAKS_OF_LICENCES)
    found = F.transform(F.regexp_extract_all("text", known, F.lit(0)), lambda s: _identifier(plain(s), lookup))
    others = F.filter(F.split(F.regexp_replace("text", known, F.lit("\n\n")), _BREAK), lambda s: s.rlike(_SPEAKS_OF_LICENCES) | s.rlike("(?i)obtain a copy"))
    rows = docs.drop("licenses", "sentences", "unknown")
    # Some known sentences, as "Released under MIT", have none of the words that speak of licences.
    rows = rows.withColumn("sentences", F.when(speaks | F.col("text").rlike(r"(?i)\b(?:under|unencumbered|misrepresented)\b"), found).otherwise(none)).withColumn("unknown", F.when(speaks, F.size(others)).otherwise(0).cast("long"))
    ruled = [F.when(_in_order("sentences", order), F.array(F.lit(name), *(F.lit("-" + c) for c in covers))) for name, order, covers in RULES]
    held = unused_name(rows, "found")
    rows = rows.withColumn(held, F.array_distinct(F.flatten(F.array_compact(F.array(*ruled)))))
    kept = F.filter(held, lambda n: ~n.startswith("-") & ~F.array_contains(held, F.concat(F.lit("-"), n)))
    return rows.withColumn("licenses", kept).drop(held)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document states, with the sentences that say so."""
    return recognise(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
