"""Plain Python versions of the corpus operators, one text at a time, to compare with."""

from __future__ import annotations

import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def quality(text: str | None) -> dict:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
    n = len(words)
    return {
        "n_words": n,
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "base_failed": n < 20 or 100 * len(covered) > 30 * n,
    }


def host_and_path(url: str | None) -> tuple[str, str]:
    at = (url or "").find("://")
    if at < 0:
        return "", ""
    rest = url[at + 3 :]
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    return host.translate(LOWER), re.split(r"[?#]", rest[len(host) :], maxsplit=1)[0]


def judge(url: str | None, rules: list[tuple[str, str, str]]) -> tuple[str | None, str]:
    host, path = host_and_path(url)
    fits = [
        (len(h + p), len(h), a == "block", h + p, a)
        for h, p, a in rules
        if host and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return max(fits)[3:] if fits else (None, "allow")


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def personal_data(text: str | None) -> list[tuple[int, int, str, int]]:
    """(start, rank, kind, end) of e-mail, ip, card and phone spans."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    return sorted(
        (m.start(), rank, kind, m.end())
        for rank, (kind, (pattern, fits)) in enumerate(kinds.items())
        for m in re.finditer(pattern, text or "")
        if fits(m[0])
    )


def shingles(text: str | None) -> set[tuple]:
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def contained(docs: dict, items: dict, least: float = 0.8) -> dict:
    out = {}
    items = {i: shingles(t) for i, t in items.items()}
    for d, text in docs.items():
        held = shingles(text)
        for i, want in items.items():
            if want and len(want & held) / len(want) >= least:
                out[d, i] = len(want & held) / len(want)
    return out


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def fingerprint(text: str | None) -> int:
    """SimHash bit by bit over three-word shingles."""
    said = words((text or "").translate(LOWER))
    if not said:
        return 0
    size = min(3, len(said))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(said[i : i + size]).encode(), 42) for i in range(len(said) - size + 1)
    ]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], distance: int = 3) -> dict[int, int]:
    """Smallest reachable key of every key, comparing all pairs."""
    root = {k: k for k in prints}

    def top(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {k: top(k) for k in prints}


def targets(sizes: dict, weights: tuple = (5, 2, 1), most: int = 3) -> dict:
    """Words to take from each source, sharing out the excess again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
        open_ -= full
    return out
