"""Find passwords, keys and other secrets in texts.

Three kinds have a form of their own: values assigned to a telling name, access
keys and long hexadecimal strings. Others are told by their novelty: a string
that stands near a telling word is compressed together with the text around it
and a dictionary of the corpus's common identifiers. Names, paths and words
repeat what is known and add few bytes; a random string adds all of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.text import stored

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "novel")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE = 6

# Words that announce a secret, and how close behind them it starts.
TELLING = re.compile(r"(?ai:passw|pwd|secret|token|credential|authorization|bearer|(?:api|access|private|auth)[_\x20-]?key)")
HINTS = ("passw", "pwd", "secret", "token", "credential", "authorization", "bearer", "key")
NEAR = 80
STRING = re.compile(r"(?<![A-Za-z0-9+/_.=~-])[A-Za-z0-9+/_.=~-]{12,}")
MIXED = re.compile(r"[0-9][^0-9]*[A-Za-z]|[A-Za-z][^A-Za-z]*[0-9]")
IDENTIFIER = r"[A-Za-z_]{3,40}"

# Text around a string that it is compressed with, and the bits that each of its
# characters must add. Random hexadecimal digits add about 7, names at most 6.
BEFORE, AFTER = 300, 150
LEAST_BITS = 6.25
DICTIONARY_WORDS = 2000


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that have a form of their own."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in ("passw", "secret", "token", "api")):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def suspects(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Places of other strings near a telling word that hold both letters and digits."""
    lower = text.lower()
    if not any(hint in lower for hint in HINTS):
        return []
    found = {}
    for word in TELLING.finditer(text):
        for near in STRING.finditer(text, word.end(), word.end() + NEAR + 12):
            if near.start() not in found:
                whole = STRING.match(text, near.start())
                found[near.start()] = near.start() + len(whole[0].rstrip("."))
    known = sorted((start, end) for _, start, end in known)
    free, at = [], 0
    for start, end in sorted(found.items()):
        while at < len(known) and known[at][1] <= start:
            at += 1
        if (at == len(known) or known[at][0] >= end) and MIXED.search(text, start, end):
            free.append((start, end))
    return free


def surroundings(text: str, start: int, end: int) -> tuple[str, str]:
    """The text before and after a string, without other strings that may be secrets."""
    return tuple(
        STRING.sub(lambda m: " " if MIXED.search(m[0]) else m[0], part)
        for part in (text[max(0, start - BEFORE) : start], text[end : end + AFTER])
    )


class Novelty:
    """Measures how many bits a string adds to what is known."""

    def __init__(self, words: list[str]):
        known = None
        if words:
            # The commonest words go last, where they are cheapest to refer to.
            known = zstandard.ZstdCompressionDict(
                " ".join(reversed(words)).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
        self.compressor = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False)

    def bits(self, string: str, before: str, after: str) -> float:
        """Bits for each character of ``string`` beyond what the text around it takes."""
        alone, joined = (len(self.compressor.compress(t.encode())) for t in (before + after, before + string + after))
        return 8 * (joined - alone) / len(string)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_bits: float = LEAST_BITS) -> DataFrame:
    """The id and ``spans`` of every row, in order of their start.

    A span has kind, start, end (code points, end exclusive) and, for the kind
    ``novel``, the bits each character adds. Whole texts are read once; only
    suspect strings are kept for the second step, with the text around them. The
    dictionary holds the identifiers that stand around suspect strings in most
    documents, counted over all of them.

    NULL and empty texts have no spans. Rows are judged one by one, so NULL and
    repeated ids are kept as they are; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    judged = f"id {rows.schema['id'].dataType.simpleString()}, spans array<struct<kind:string,start:int,end:int,bits:double>>"
    strings = "others array<struct<start:int,string:string,before:string,after:string>>"

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, others = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                known = base_spans(text)
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in known])
                others.append(
                    [
                        dict(zip(("start", "string", "before", "after"), (s, text[s:e], *surroundings(text, s, e))))
                        for s, e in suspects(text, known)
                    ]
                )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, span_type), pa.array(others, string_type)], ["id", "spans", "others"]
            )

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(words)
        for batch in batches:
            spans = []
            for known, others in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                for o in others:
                    bits = novelty.bits(o["string"], o["before"], o["after"])
                    if bits >= least_bits:
                        end = o["start"] + len(o["string"])
                        known.append({"kind": "novel", "start": o["start"], "end": end, "bits": bits})
                spans.append(sorted(known, key=lambda s: (s["start"], KINDS.index(s["kind"]))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, span_type)], ["id", "spans"])

    span_type = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("bits", pa.float64())])
    )
    string_type = pa.list_(
        pa.struct([("start", pa.int32()), ("string", pa.string()), ("before", pa.string()), ("after", pa.string())])
    )
    seen = stored(rows.mapInArrow(first, f"{judged}, {strings}"), "suspects")
    words = common_identifiers(seen.where("size(others) > 0"))
    return seen.mapInArrow(second, judged).withColumnRenamed("id", id_col)


def common_identifiers(seen: DataFrame, most: int = DICTIONARY_WORDS) -> list[str]:
    """The identifiers that stand around suspect strings in most rows, at least two; at most ``most`` short words."""
    around = F.array_join(F.flatten(F.transform("others", lambda o: F.array(o["before"], o["after"]))), " ")
    words = F.array_distinct(F.regexp_extract_all(around, F.lit(f"({IDENTIFIER})")))
    counts = seen.select(F.explode(words).alias("word")).groupBy("word").count().where("count > 1")
    return [r.word for r in counts.orderBy(F.desc("count"), "word").limit(most).collect()]


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
