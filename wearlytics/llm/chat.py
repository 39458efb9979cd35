"""Conversations as training text, with the places of every turn and of what is learned.

The formatter knows nothing of a template but that it turns a list of turns into
text. It renders the conversation turn by turn: what a turn adds to the previous
output is its span. Two renderings that differ in the turn's text alone show
where in the span the text stands. Templates that change earlier output when a
turn is added are noticed, since their spans would be wrong.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role, text
Template = Callable[[Sequence[Turn]], str]

# The marks of the standard template: "### role: text</turn>" and a line feed.
OPEN, CLOSE = "### ", "</turn>"
MARKED_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", re.DOTALL)


def escaped(text: str) -> str:
    """``text`` without the template's marks in it; ``unescaped`` gives it back."""
    return text.replace("\\", "\\\\").replace(OPEN, "#\\## ").replace(CLOSE, "<\\/turn>")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def standard_template(turns: Sequence[Turn]) -> str:
    return "".join(
        [f"{OPEN}{escaped(role).replace(':', '\\:')}: {escaped(text)}{CLOSE}\n" for role, text in turns]
    )


def parsed(formatted: str) -> list[Turn]:
    """The turns in text that the standard template made."""
    return [(unescaped(role), unescaped(text)) for role, text in MARKED_TURN.findall(formatted)]


def _frame(template: Template, before: list[Turn], role: str, since: int) -> tuple[int, int]:
    """Where the text of the next turn starts in the output, and how much follows it.

    The output is known to be that of the turns ``before`` up to ``since``.
    """
    one, other = (template([*before, (role, probe)])[since:] for probe in "ab")
    head = len(os.path.commonprefix([one, other]))
    return since + head, len(one) - head - 1


def render(turns: Sequence[Turn], template: Template, learned: frozenset[str]) -> dict:
    """The formatted text; each turn's span and its text's span; the first turn that rewrites history."""
    text, spans = "", []
    for number, (role, _) in enumerate(turns):
        longer = template(turns[: number + 1])
        if not longer.startswith(text):
            return {"formatted": template(turns), "turns": [], "loss": [], "rewritten_at": number}
        head, tail = _frame(template, turns[:number], role, len(text))
        span = {"start": len(text), "end": len(longer), "text_start": head, "text_end": len(longer) - tail}
        spans.append({"role": role} | span)
        text = longer
    loss = [{"start": s["text_start"], "end": s["text_end"]} for s in spans if s["role"] in learned]
    return {"formatted": text, "turns": spans, "loss": loss, "rewritten_at": None}


SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
TURN = pa.struct([("role", pa.string()), *[(n, pa.int64()) for n in ("start", "end", "text_start", "text_end")]])
OUTPUT = [("formatted", pa.string()), ("turns", pa.list_(TURN)), ("loss", pa.list_(SPAN)), ("rewritten_at", pa.int32())]
OUTPUT_DDL = (
    "conv_id {id}, formatted string, "
    "turns array<struct<role:string,start:bigint,end:bigint,text_start:bigint,text_end:bigint>>, "
    "loss array<struct<start:bigint,end:bigint>>, rewritten_at int"
)


def format_conversations(
    conversations: DataFrame,
    template: Template = standard_template,
    learned: Sequence[str] = ("assistant",),
) -> DataFrame:
    """One row per conversation (``conv_id``), its rows (role, text) in the order of ``turn``.

    ``formatted`` is the training text; ``turns`` has each turn's span and that of
    its text; ``loss`` has the spans to learn from, the texts of the ``learned``
    roles. Places count characters, ends exclusive. If the template changes
    earlier output, ``rewritten_at`` is the first turn (from 0) that makes it do
    so, and there are no spans; else it is NULL.

    NULL text or role is empty. Rows with the same turn number are ordered by
    role and text, NULL turns first; repeated rows are turns of their own. Rows
    with a NULL conv_id form one conversation. Other columns are not read. A
    conversation is formatted in one task, as one string.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("said"))
    roles = frozenset(learned)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [render([(t["role"], t["text"]) for t in said.as_py()], template, roles) for said in batch.column(1)]
            columns = [pa.array([m[name] for m in made], kind) for name, kind in OUTPUT]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["conv_id", *dict(OUTPUT)])

    id_type = grouped.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(each, OUTPUT_DDL.format(id=id_type))
