"""Token ids of texts, with the ids of words that occur again kept at hand.

A byte-level BPE tokenizer splits text before every space that a word follows,
and between letters and punctuation, and encodes the pieces one by one, so a
piece has the same ids wherever it stands. Encoding each distinct piece once
gives the same ids as encoding the whole text, several times faster.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
from tokenizers import Tokenizer

TOKENIZER = "byte_bpe_50k.json"
MAX_PIECES = 350_000
CHARS_AT_ONCE = 300_000
SPACE_IN_A_ROW = re.compile(r" (?!\S)")
# Marks a piece that no space stands before; texts that hold this character are encoded whole.
GLUED = "\0"
LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
# Punctuation right after a letter. The apostrophe is left out, as "'s" and the like are pieces of their own.
AFTER_LETTER = re.compile(rf"[!-&(-/:-@\[-`{{-~\n](?<=[{LETTER}].)", re.DOTALL)
# A single line break before a letter. Of several, the split depends on what follows.
LINE_END = re.compile(rf"\n(?<=[!-~]\n)(?=[{LETTER}])")


class Encoder:
    """Turns texts into ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        told = json.loads(self.tokenizer.to_str())
        split = told["pre_tokenizer"] or {}
        self.by_piece = (
            told["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex") is True
            and split.get("add_prefix_space") is False
        )
        # Tokens that are found in the text before it is split; a text with one is encoded whole.
        self.added = [t["content"] for t in told["added_tokens"]]
        # The ids whose token starts with a space, which this kind of tokenizer writes as a G with a dot.
        spaced = [i for token, i in self.tokenizer.get_vocab().items() if token[0] == "Ġ"]
        self.starts_piece = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.starts_piece[spaced] = True
        # The pieces met lately, and those met in the period before.
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Keep the ids of each piece. Those with a space before them are encoded many to a text."""
        glued = [p for p in pieces if p[:1] == GLUED]
        self.known.update(zip(glued, [ids.tobytes() for ids in self._whole([p[1:] for p in glued])]))
        pieces = [p for p in pieces if p[:1] != GLUED]
        for at in range(0, len(pieces), 100):
            some = pieces[at : at + 100]
            line = "".join([" " + p for p in some])
            if line.count(" ") == len(some):
                ids = self._whole([line])[0]
                starts = [*(4 * np.flatnonzero(self.starts_piece[ids])).tolist(), 4 * len(ids)]
                raw = ids.tobytes()
                each = [raw[a:b] for a, b in pairwise(starts)]
            else:
                each = [ids.tobytes() for ids in self._whole([" " + p for p in some])]
            self.known.update(zip(some, each, strict=True))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text in turn; none for NULL or empty text."""
        group: list[str] = []
        chars = 0
        for text in texts:
            group.append(text or "")
            chars += len(group[-1])
            if chars > CHARS_AT_ONCE:
                yield from self._encode(group)
                group, chars = [], 0
        yield from self._encode(group)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        if not self.by_piece:
            yield from map(np.ndarray.tobytes, self._whole(texts))
            return
        split = [[t] if GLUED in t or any(a in t for a in self.added) else _pieces(t) for t in texts]
        firsts = self._whole([p.pop(0) for p in split])
        if len(self.known) > MAX_PIECES:
            self.known, self.earlier = {}, self.known
        new = set(chain.from_iterable(split)).difference(self.known)
        again = {p: self.earlier[p] for p in new if p in self.earlier}
        self.known.update(again)
        self._learn([p for p in new if p not in again])
        ids_of = self.known.__getitem__
        for first, rest in zip(firsts, split):
            yield first.tobytes() + b"".join(map(ids_of, rest))


def _pieces(text: str) -> list[str]:
    """``text`` cut at the spaces that a word follows, which are left out, and around punctuation.

    A piece that no space stands before starts with ``GLUED``, save the first.
    """
    text = AFTER_LETTER.sub(f" {GLUED}\\g<0>", LINE_END.sub(f"\n {GLUED}", text))
    parts = text.split(" ")
    if not SPACE_IN_A_ROW.search(text):
        return parts
    joined = parts[:1]
    for part in parts[1:]:
        # Of several white-space characters in a row, the split depends on what follows.
        if not part or part[0].isspace():
            joined[-1] += " " + part
        else:
            joined.append(part)
    return joined


@lru_cache(maxsize=2)
def encoder(folder: str | None = None, name: str = TOKENIZER) -> Encoder:
    """The encoder of this Python process, kept from task to task.

    ``folder`` defaults to the one that TOKENIZER_DIR names on each machine.
    """
    return Encoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
