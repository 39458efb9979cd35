"""Merkle proofs against a plain Python tree, over documents made up for the test."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from wearlytics.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The top digest, and for each leaf the digests beside its way up."""
    places, beside = list(range(len(digests))), [[] for _ in digests]
    while len(digests) > 1:
        for way, p in zip(beside, places):
            way += [d for i, d in enumerate(digests) if i // 16 == p // 16 and i != p]
        places = [p // 16 for p in places]
        digests = [digest(*digests[i : i + 16]) for i in range(0, len(digests), 16)]
    return digests[0], beside


def test_proofs_match_a_plain_tree(spark):
    sizes = {None: 1, "": 16, "Z": 17, "a": 300, "é": 2, **{f"s{i:02}": 1 for i in range(15)}}
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 1
            rows.append((i * 37 % 1000, source, None if i % 5 == 0 else "en", i, None if i % 11 == 0 else f"Text É{i % 4}"))
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    # The columns beside the given ones carry names that the tree uses itself.
    docs = docs.withColumn("family", F.lit(1)).withColumn("digest", F.lit("x")).withColumn("pos", F.lower("text"))
    got = {r.doc_id: r for r in manifest.proofs(docs.repartition(5), {"text": "pos"}).collect()}

    subroots, ways = {}, {}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    for source in order:
        own = sorted(r for r in rows if r[1] == source)
        subroots[source], beside = climb([leaf(r) for r in own])
        ways |= {r[0]: way for r, way in zip(own, beside)}
    root, above = climb([subroots[s] for s in order])
    above = dict(zip(order, above))
    assert len(got) == len(rows)
    for r in rows:
        seen = got[r[0]]
        assert (seen.leaf, seen.subroot, seen.root) == (leaf(r), subroots[r[1]], root)
        assert seen.proof_sha256 == digest(*ways[r[0]], *above[r[1]])
        assert seen.verified == (r[4] is None) == (seen.folded_root == root)


def test_odd_documents(spark):
    ddl = "doc_id long, source string, lang string, n_chars long, text string"
    rows = [(None, None, None, None, None)] * 2 + [(1, "a", "en", 1, ""), (1, "a", "en", 1, ""), (1, "a", "en", 1, "b" * 200_000)]
    docs = spark.createDataFrame(rows, ddl)
    found = manifest.audit(docs).collect()
    assert len(found) == 5 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert {r.root for r in manifest.audit(docs.repartition(4)).collect()} == {found[0].root}
    assert manifest.audit(docs.limit(0)).collect() == []
