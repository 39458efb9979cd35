"""Personal data in text: patterns propose spans, checks confirm them, context scores them.

Everything happens within a row: the text between matches and the matches
themselves give each span's place, so positions need no second table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` is the form it takes; ``check`` is a SQL condition on the match
    ``m``; ``score`` is the confidence without context, and ``context`` holds
    the words that raise it by ``CONTEXT_BONUS`` when one is near.
    """

    name: str
    pattern: str
    check: str
    score: float
    context: str


def _digits(m: str) -> str:
    return f"regexp_replace({m}, '[^0-9]', '')"


def _luhn(m: str) -> str:
    """The Luhn sum of the digits of ``m`` is a multiple of 10."""
    doubled = "2 * cast(c AS INT) - IF(c >= '5', 9, 0)"
    each = f"transform(array_remove(split(reverse({_digits(m)}), ''), ''), (c, i) -> IF(i % 2 = 0, cast(c AS INT), {doubled}))"
    return f"aggregate({each}, 0, (total, x) -> total + x) % 10 = 0"


def _mod97(m: str) -> str:
    """An account number with its first four characters last, letters as 10 to 35, is 1 modulo 97."""
    plain = f"replace({m}, ' ', '')"
    turned = f"array_remove(split(concat(substring({plain}, 5), left({plain}, 4)), ''), '')"
    step = "IF(c <= '9', (rest * 10 + ascii(c) - 48) % 97, (rest * 100 + ascii(c) - 55) % 97)"
    return f"aggregate({turned}, 0, (rest, c) -> {step}) = 1"


_PART = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_LOCAL = "A-Za-z0-9._%+-"

# Countries by the length of their account numbers: those of the IBAN registry
# and those whose banks use the form without being registered.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# The country fixes the length, so that words after the number are not taken in.
_IBAN = "|".join(
    rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{length - 4}}}"
    for length, codes in IBAN_COUNTRIES.items()
)

# The patterns are written with possessive quantifiers and look-behinds, which
# match the same spans as plain ones but take linear time and constant stack on
# very long runs of digits or letters.
KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        0.9,
        "mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        rf"m rlike '^({_PART}[.]){{3}}{_PART}$'",
        0.6,
        "ip|server|host|login",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?+[0-9])++",
        f"length({_digits('m')}) BETWEEN 14 AND 19 AND {_luhn('m')}",
        0.7,
        "card|visa|credit|payment",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({_digits('m')}) BETWEEN 10 AND 15",
        0.6,
        "phone|tel|call|mobile",
    ),
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])",
        _mod97("m"),
        0.7,
        "iban|account|bank|transfer",
    ),
    # Nine digits in this form are often something else: only context confirms them.
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "true",
        0.3,
        "ssn|social security",
    ),
    # Keys and tokens have no checksum; many different characters, and context, confirm them.
    Kind(
        "secret",
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+",
        "m rlike '[0-9]' AND m rlike '[A-Za-z]' AND size(array_distinct(split(m, ''))) > 10",
        0.3,
        "token|secret|passw|api.?key|credential",
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40
PART_CHARS = 1000
THRESHOLD = 0.5

_SPAN = "struct<start:int,rank:int,kind:string,stop:int,text:string>"


def _sql_string(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _matches(kind: Kind, rank: int, text: str) -> str:
    """SQL for the confirmed spans of one kind, in order."""
    pattern = _sql_string(kind.pattern)
    span = (
        f"struct(acc.at + length(x.gap) AS start, {rank} AS rank, '{kind.name}' AS kind, "
        "acc.at + length(x.gap) + length(x.m) AS stop, x.m AS text)"
    )
    # The text around n matches comes in n + 1 pieces; the last has no match after it.
    pieces = (
        f"zip_with(split({text}, {pattern}, -1), regexp_extract_all({text}, {pattern}, 0), "
        "(gap, m) -> struct(gap, m))"
    )
    # Appending copies the array, so n matches are placed in about sqrt(n) blocks, and then the blocks.
    width = "cast(ceil(sqrt(size(p))) AS INT)"
    blocks = f"transform(sequence(1, size(p), {width}), first -> slice(p, first, {width}))"
    block = (
        f"aggregate(b, struct(0 AS at, cast(array() AS array<{_SPAN}>) AS spans), "
        f"(acc, x) -> struct(acc.at + length(x.gap) + length(x.m) AS at, array_append(acc.spans, {span}) AS spans))"
    )
    starts = "slice(aggregate(d, array(0), (acc, b) -> array_append(acc, element_at(acc, -1) + b.at)), 1, size(d))"
    moved = "struct(s.start + by AS start, s.rank AS rank, s.kind AS kind, s.stop + by AS stop, s.text AS text)"
    joined = f"flatten(zip_with(d, {starts}, (b, by) -> transform(b.spans, s -> {moved})))"
    placed = (
        f"flatten(transform(filter(array(filter({pieces}, x -> x.m IS NOT NULL)), p -> size(p) > 0), "
        f"p -> element_at(transform(array(transform({blocks}, b -> {block})), d -> {joined}), 1)))"
    )
    check = re.sub(r"\bm\b", "s.text", kind.check)
    return f"filter({placed}, s -> {check})"


def find_personal_data(
    docs: DataFrame,
    kinds: tuple[Kind, ...] = KINDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Spans of personal data in every whole text: one row per input row, id and ``spans``.

    Each span has start and end (characters, end exclusive), kind, text and
    score, ordered by start, then by the order of ``kinds``. Per kind, matches
    are the leftmost ones that do not overlap; a match that fails its check is
    dropped and not tried again further in. Spans scoring below ``threshold``
    are left out. NULL or empty text has no spans; NULL ids and repeated rows
    are kept.
    """
    df = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("__text"))
    found = F.concat(*[F.expr(_matches(k, i, "__text")) for i, k in enumerate(kinds)])
    df = df.select(id_col, "__text", F.array_sort(found).alias("__found"))
    # Characters far into a text take long to reach, so context is read from parts of it.
    parts = F.regexp_extract_all("__text", F.lit(f"(?s).{{1,{PART_CHARS}}}"), F.lit(0))
    df = df.withColumn("__parts", F.when(F.size("__found") > 0, parts))

    def characters(at: Column, n: Column) -> Column:
        part = F.floor(at / PART_CHARS).cast("int")
        here = [F.coalesce(F.get("__parts", k), F.lit("")) for k in (part, part + 1)]
        return F.substring(F.concat(*here), at % PART_CHARS + 1, n)

    def scored(s: Column) -> Column:
        before = F.least(s["start"], F.lit(CONTEXT_CHARS))
        near = F.lower(
            F.concat_ws(" ", characters(s["start"] - before, before), characters(s["stop"], F.lit(CONTEXT_CHARS)))
        )
        score = F.lit(0.0)
        for i, k in enumerate(kinds):
            bonus = F.when(near.rlike(rf"\b({k.context})"), CONTEXT_BONUS).otherwise(0.0)
            score = F.when(s["rank"] == i, F.lit(k.score) + bonus).otherwise(score)
        return F.struct(s["start"].alias("start"), s["stop"].alias("end"), s["kind"].alias("kind"),
                        s["text"].alias("text"), score.alias("score"))

    return df.select(
        id_col, F.filter(F.transform("__found", scored), lambda s: s["score"] >= threshold).alias("spans")
    )


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )
