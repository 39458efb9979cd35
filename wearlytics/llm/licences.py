"""Licences stated in documents, recognised sentence by sentence.

Each sentence of a text is normalised and looked up among known licence
sentences. The identifiers of those found, in order, are matched against
licence rules, the most specific first; what a rule matches is used up.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Creative Commons licences: element codes and the versions that have them.
CC_CODES = ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
CC_WORDS = {"by": "Attribution", "sa": "ShareAlike", "nc": "NonCommercial", "nd": "NoDerivatives"}

# GNU licences: identifier, full name, short name, version, and the identifiers
# of the notices for "this version or later" and "this version".
GNU = (
    ("GPL-2", "General Public License", "GPL", "2", "GPL-2-later", "GPL-2-only"),
    ("GPL-3", "General Public License", "GPL", "3", "GPL-free", "GPL-3-only"),
    ("LGPL-2", "Library General Public License", "LGPL", "2", "LGPL-2-later", "LGPL-2-only"),
    ("LGPL-2.1", "Lesser General Public License", "LGPL", "2.1", "LGPL-2.1-later", "LGPL-2.1-only"),
    ("LGPL-3", "Lesser General Public License", "LGPL", "3", "LGPL-3-later", "LGPL-3-only"),
    ("AGPL-3", "Affero General Public License", "AGPL", "3", "AGPL-3-later", "AGPL-3-only"),
)


def _versions(name: str, version: str) -> list[str]:
    """The ways to print a licence's name with its version."""
    numbers = {version, version.removesuffix(".0"), version if "." in version else f"{version}.0"}
    return [f"{name} {v}{n}" for n in sorted(numbers) for v in ("", "v", "v. ", "version ")]


def _gnu_sentences() -> dict[str, tuple[str, ...]]:
    out = {}
    for key, full, short, version, later, only in GNU:
        names = [n for name in (f"GNU {full}", f"GNU {short}", short) for n in _versions(name, version)]
        names += [f"{g}{short}v{version}" for g in ("", "GNU ")]
        published = "as published by the Free Software Foundation"
        out[f"{key}-name"] = tuple(names)
        out[later] = (
            *[f"GNU {full} {published}, {either}version {version} of the License, or (at your option) any later version"
              for either in ("either ", "")],
            *[f"{n}{end}" for n in names for end in (" or later", " or any later version",
                                                      " or (at your option) any later version")],
        )
        out[only] = (
            f"GNU {full} {published}; version {version} of the License",
            f"GNU {full} {published}, version {version}",
            *[f"{n}{end}" for n in names for end in (" only", f" {published}")],
        )
    return out


def _cc_names(code: str, version: str) -> tuple[str, ...]:
    spelled = [CC_WORDS[c] for c in code.split("-")]
    # Earlier versions print some elements in two words or in another form or order.
    parted = {"ShareAlike": "Share Alike", "NonCommercial": "Non-Commercial", "NoDerivatives": "No Derivatives"}
    works = ["NoDerivs" if w == "NoDerivatives" else w for w in spelled]
    forms = {" ".join(x) for x in (spelled, works, [parted.get(w, w) for w in spelled])}
    ports = ("", " International", " Unported", " Generic")
    ends = [f"{port}{end}" for port in ports for end in ("", " License", f" License (CC {code} {version})")]
    long = [f"Creative Commons {f} {version}{end}" for f in sorted(forms) for end in ends]
    short = [f"{cc} {code} {version}{end}" for cc in ("CC", "Creative Commons") for end in ends]
    return tuple(long + short)


# Known sentences (as printed) by identifier: sentences of public licence texts,
# of the notices their publishers recommend, and names of licences. ``<holder>``
# and the like stand for 1 to 20 words. A name counts alone or as in "this work
# is licensed under the ..."; one printed here as "under ..." only as the latter.
SENTENCES: dict[str, tuple[str, ...]] = {
    "Reserved": ("All rights reserved", "Copyright <holder> all rights reserved"),
    "MIT-name": ("MIT License", "MIT License (MIT)", "MIT/Expat License", "Expat License", "under MIT"),
    "MIT-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions",
    ),
    "MIT-notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
    ),
    "ISC-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "BSD-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "BSD-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    ),
    "BSD-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution",
    ),
    "BSD-advert": (
        "All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement",
    ),
    "BSD-endorse": tuple(
        f"{names} be used to endorse or promote products derived from this software without specific prior "
        "written permission"
        for names in (
            "Neither the name of <holder> nor the names of its contributors may",
            "Neither the name of <holder> nor the names of <its> contributors may",
            "Neither the name of <holder> nor the names of any contributors may",
            "Neither the name <holder> nor the names of its contributors may",
            "The names of its contributors may not",
            "The name of <holder> may not",
        )
    ),
    "BSD-2-name": ("BSD 2-Clause License", "BSD-2-Clause", "2-clause BSD License", "Simplified BSD License"),
    "BSD-3-name": ("BSD 3-Clause License", "BSD-3-Clause", "3-clause BSD License", "New BSD License",
                   "Modified BSD License"),
    "ISC-name": ("ISC License",),
    "Apache-2.0-name": (
        "Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
        "Apache License Version 2.0, January 2004",
        "Apache 2.0 License",
        "Apache Software License 2.0",
        *_versions("Apache License", "2.0"),
        *_versions("Apache", "2.0"),
    ),
    "Apache-2.0-copy": (
        "You may obtain a copy of the License at",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL-name": ("under GNU General Public License", "under GNU GPL", "under GPL"),
    "MPL-1.1-name": (
        "Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the "
        "License",
        *_versions("Mozilla Public License", "1.1"),
        *_versions("MPL", "1.1"),
    ),
    "MPL-2.0-name": (*_versions("Mozilla Public License", "2.0"), *_versions("MPL", "2.0")),
    "CC0-name": (
        "CC0",
        "CC0 1.0",
        "CC0 1.0 Universal",
        "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication",
        "Creative Commons CC0 1.0 Universal",
        "Creative Commons CC0 1.0 Universal Public Domain Dedication",
        "Creative Commons CC0 License",
        "Creative Commons Zero v1.0 Universal",
    ),
    "CC0-waiver": (
        "To the extent possible under law, <author> has waived all copyright and related or neighboring rights to <work>",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
        "rights to this software to the public domain worldwide",
    ),
    "EPL-1.0-name": tuple(_versions("Eclipse Public License", "1.0")),
    "EPL-2.0-name": tuple(_versions("Eclipse Public License", "2.0")),
    "BSL-1.0-name": (
        *_versions("Boost Software License", "1.0"),
        "Boost Software License - Version 1.0 - August 17th, 2003",
    ),
    "Unlicense-name": ("The Unlicense", "Unlicense"),
    "Unlicense-free": ("This is free and unencumbered software released into the public domain",),
    "PublicDomain-name": ("This work is in the public domain", "This work has been dedicated to the public domain"),
} | _gnu_sentences() | {
    f"CC-{code.upper()}-{version}-name": _cc_names(code, version) for code in CC_CODES for version in CC_VERSIONS
}

# Licence and the identifiers that state it, in the order they must follow each
# other. Rules are tried from first to last.
RESERVED = "All-Rights-Reserved"
RULES: list[tuple[str, tuple[str, ...]]] = [
    ("BSD-4-Clause", ("BSD-grant", "BSD-source", "BSD-binary", "BSD-advert", "BSD-endorse")),
    ("BSD-3-Clause", ("BSD-grant", "BSD-source", "BSD-binary", "BSD-endorse")),
    ("BSD-2-Clause", ("BSD-grant", "BSD-source", "BSD-binary")),
    ("MIT", ("MIT-name", "MIT-grant", "MIT-notice")),
    ("MIT", ("MIT-grant", "MIT-notice")),
    ("MIT", ("MIT-name",)),
    ("ISC", ("ISC-grant",)),
    ("Apache-2.0", ("Apache-2.0-name", "Apache-2.0-copy")),
    ("Apache-2.0", ("Apache-2.0-name",)),
    ("BSD-3-Clause", ("BSD-3-name",)),
    ("BSD-2-Clause", ("BSD-2-name",)),
    ("ISC", ("ISC-name",)),
    *[
        (f"{key if '.' in key else key + '.0'}{end}", (sentence,))
        for key, _, _, _, later, only in GNU
        for end, sentence in (("-or-later", later), ("-only", only), ("", f"{key}-name"))
    ],
    ("GPL", ("GPL-name",)),
    ("MPL-1.1", ("MPL-1.1-name",)),
    ("MPL-2.0", ("MPL-2.0-name",)),
    ("EPL-1.0", ("EPL-1.0-name",)),
    ("EPL-2.0", ("EPL-2.0-name",)),
    ("BSL-1.0", ("BSL-1.0-name",)),
    ("CC0-1.0", ("CC0-waiver",)),
    ("CC0-1.0", ("CC0-name",)),
    ("Unlicense", ("Unlicense-free",)),
    ("Unlicense", ("Unlicense-name",)),
    ("Public-Domain", ("PublicDomain-name",)),
] + [(f"CC-{c.upper()}-{v}", (f"CC-{c.upper()}-{v}-name",)) for c in CC_CODES for v in CC_VERSIONS] + [
    (RESERVED, ("Reserved",))
]


# Short identifiers, as source files and package descriptions give them.
for _name, (_id, *_more) in RULES:
    if not _more and _name != RESERVED:
        SENTENCES[_id] += tuple(f"{label}: {_name}" for label in ("SPDX-License-Identifier", "License"))

# Sentences may start and end at a line's end, and at a full stop, exclamation or
# question mark or colon before white space.
SENTENCE_END = "[.!?:](?!\\S)"

# The patterns below are for normalised text; a space in them also fits a line's end.
_ANY_WORDS = "\\S++(?: \\S++){0,19}?"
_INTRODUCTION = (
    "(?:[a-z0-9] )?"  # the number of a list item
    "(?:(?:(?!(?:not?|none|nothing|never|neither|if|whether) )\\S++ ){0,12}?"
    "(?:(?:(?:licensed|released|distributed|published|provided|available|offered|shared|licenses this file to you"
    "|you (?:can|may) redistribute it and or modify it) under|subject to) (?:the terms (?:and conditions )?of )?))?"
    "(?:either (?:of )?)?(?:(?:the|an?) )?"
)
_AFTER_INTRODUCTION = "(?<=(?:under|of|to|either) (?:(?:the|an?) )?)"
_POINTER = "(?: (?:see|https?|which is available at)(?: \\S++){1,15}?| at your option)?"


def normalised(text: Column) -> Column:
    """Lower case, with single spaces between words and single line feeds between lines and sentences."""
    lines = F.regexp_replace(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), SENTENCE_END, "\n")
    spaced = F.regexp_replace(lines, "[^\\p{L}\\p{N}\\n]+", " ")
    return F.trim(F.regexp_replace(spaced, " ?\\n[ \\n]*+", "\n"))


def _words(printed: str) -> tuple[str, ...]:
    """The normalised words of a known sentence, ``<>`` for each placeholder."""
    marked = re.sub(r"<\w+>", " <> ", printed.lower().replace("licence", "license"))
    return tuple(re.findall(r"<>|[^\W_]+", marked))


def _any_of(sentences: Iterable[Sequence[str]]) -> str:
    """A pattern for any of the sentences that looks at shared beginnings once; longer ones are tried first."""
    by_word: dict[str, list[Sequence[str]]] = {}
    for first, *rest in sentences:
        by_word.setdefault(first, []).append(rest)
    parts = []
    for word, rests in by_word.items():
        more = [r for r in rests if r]
        after = f" {_any_of(more)}" if more else ""
        parts.append((_ANY_WORDS if word == "<>" else word) + (f"(?:{after})?" if len(more) < len(rests) else after))
    return f"(?:{'|'.join(parts)})"


def find_licences(
    docs: DataFrame,
    known: Mapping[str, Sequence[str]] = SENTENCES,
    rules: Sequence[tuple[str, Sequence[str]]] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licences each document states: one row per input row.

    Columns: the id; ``licences``, distinct, in the order of ``rules``; and
    ``sentence_ids``, the licence sentences in the order of the text. Both arrays
    are empty for a document without licence sentences and for NULL or empty
    text. A recognised sentence that no rule uses shows in sentence_ids only.
    NULL ids and repeated rows are kept.

    ``known`` and ``rules`` are small constants compiled into the query, so each
    document is judged within its row and nothing is shuffled.
    """
    ids = {_words(s): i for i, forms in known.items() for s in forms}
    named = {w[1:]: i for w, i in ids.items() if w[0] == "under"}
    ids = {w: i for w, i in ids.items() if w[0] != "under"}
    some = _any_of(ids) + (f"|(?={_any_of(named)}){_AFTER_INTRODUCTION}{_any_of(named)}" if named else "")
    pattern = f"(?<![^\n]){_INTRODUCTION}({some}){_POINTER}(?![^\n])".replace(" ", "[ \n]")
    fixed = "\n".join(f"{' '.join(w)}\t{i}" for w, i in (ids | named).items() if "<>" not in w)
    table = F.str_to_map(F.lit(fixed), F.lit("\n"), F.lit("\t"))

    def look_up(sentence: Column) -> Column:
        one_line = F.translate(sentence, "\n", " ")
        open_ones = [F.when(one_line.rlike(f"^{_any_of([w])}$"), i) for w, i in ids.items() if "<>" in w]
        return F.coalesce(F.try_element_at(table, one_line), *open_ones)

    # "Under A or B" states both. No pattern reaches across two line feeds.
    names = _any_of(w for w, i in (ids | named).items() if i.endswith("-name") and "<>" not in w)
    choice = f" or (?:under )?(?=(?:the )?{names}(?![^ \n]))".replace(" ", "[ \n]")
    text = F.regexp_replace(normalised(F.coalesce(F.col(text_col), F.lit(""))), choice, "\n\nlicensed under ")
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), look_up)
    df = docs.select(id_col, found.alias("sentence_ids"))

    def in_order(ids: Sequence[str]) -> str:
        """A pattern for the ids one after the other; sentences that are no part of the rule may stand between."""
        parts = [re.escape(i) for i in ids]
        others = rf"((?:\|(?!(?:{'|'.join(parts)})\|)[^|]+\|)*)"
        return others.join(rf"\|{p}\|" for p in parts)

    order = F.array(
        *[
            F.struct(
                F.lit(name).alias("name"),
                F.lit(in_order(ids)).alias("ids"),
                F.lit("".join(f"${k}" for k in range(1, len(ids)))).alias("others"),
            )
            for name, ids in rules
        ]
    )
    start = F.struct(
        F.concat(F.lit("|"), F.array_join("sentence_ids", "||"), F.lit("|")).alias("left"),
        F.array().cast("array<string>").alias("found"),
    )

    def apply(state: Column, rule: Column) -> Column:
        used = F.struct(
            F.regexp_replace(state["left"], rule["ids"], rule["others"]).alias("left"),
            F.array_append(state["found"], rule["name"]).alias("found"),
        )
        return F.when(F.regexp_like(state["left"], rule["ids"]), used).otherwise(state)

    licences = F.array_distinct(F.aggregate(order, start, apply, lambda state: state["found"]))
    # Beside a licence, reserved rights are part of the copyright line.
    licences = F.when(F.size(licences) > 1, F.array_remove(licences, RESERVED)).otherwise(licences)
    none = F.array().cast("array<string>")
    return df.select(
        id_col, F.when(F.size("sentence_ids") > 0, licences).otherwise(none).alias("licences"), "sentence_ids"
    )
