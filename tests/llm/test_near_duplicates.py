"""SimHash groups, benchmark containment and the source mix against plain Python versions."""

from __future__ import annotations

import random

import pytest

from tests.llm import plain
from wearlytics.llm import decontamination, mixing, simhash

TEXTS = [None, "", "One two", "one TWO", "É b c", "a  b\tc\nd e f g", "z " * 5000]


def test_fingerprints_match_plain_python():
    rng = random.Random(3)
    texts = TEXTS + [" ".join(rng.choices(["Ab", "é", "c", "D\u00a0e", "f."], k=rng.randint(1, 90))) for _ in range(60)]
    for text in texts:
        assert simhash.fingerprint(text and text.encode()) % 2**64 == plain.fingerprint(text), text


@pytest.mark.parametrize("dense", [simhash.DENSE, 2])
def test_groups_hold_every_link(spark, monkeypatch, dense):
    """Chains of prints that differ in 1 to 4 bits, some of them in the sign bit; once as if all buckets were dense."""
    monkeypatch.setattr(simhash, "DENSE", dense)
    rng = random.Random(dense)
    prints, n = {}, 0
    for _ in range(25):
        fp = rng.getrandbits(64)
        for _ in range(rng.randint(1, 7)):
            prints[n] = fp
            n += 1
            for b in rng.sample(range(64), rng.randint(1, 4)):
                fp ^= 1 << b
    rows = [(k, fp - 2**64 if fp >> 63 else fp) for k, fp in prints.items()]
    links = simhash.links(spark.createDataFrame(rows, "node long, fp long"))
    roots = {r.node: r.root for r in simhash.components(links).collect()}
    assert {k: roots.get(k, k) for k in prints} == plain.groups(prints)


def test_near_duplicates_of_odd_documents(spark):
    base = [f"w{i}" for i in range(400)]
    near = base[:399] + ["other"]
    rows = [(5, " ".join(base)), (3, " ".join(base)), (9, " ".join(near)), (4, None), (2, ""), (None, " ".join(base)),
            (7, "on its own"), (7, "on its own")]
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], "doc_id long, text string, fp string, component_id int")
    found = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    prints = {i: plain.fingerprint(t) for i, t in rows if i}
    roots = plain.groups(prints)
    assert found == sorted((i or 0, roots[i or 3]) for i, _ in rows)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted([0, 7, 7, 2, 3])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_contained_items_match_plain_python(spark):
    rng = random.Random(8)
    word = lambda: f"w{rng.randint(0, 400)}"
    items = {i: " ".join(word() for _ in range(rng.randint(3, 70))) for i in range(40)} | {98: None, 99: "a b c d"}
    docs = {0: None, 1: "", 2: "a b c d", 3: " ".join(map(str, range(20000)))}
    for i in range(10, 90):
        said = items[rng.randrange(40)].upper().split()
        cut = rng.randint(0, len(said) // 3)
        docs[i] = " ".join([*(word() for _ in range(rng.randint(0, 300))), *said[cut:], word()])
    made = spark.createDataFrame([(k, v, "x") for k, v in docs.items()] * 2, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.find_contaminated(made, bench).collect()}
    assert found == pytest.approx(plain.contained(docs, items))
    clean = decontamination.without_contaminated(made, bench)
    assert clean.columns == made.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(2 * [d for d in docs if d not in {k[0] for k in found}])
    assert decontamination.find_contaminated(made, bench.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "b", "B", "é", None, "c", "c", "c", "c"])) for i in range(900)]
    rows += [(1000, None, "d"), (1001, "x y", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs).collect()
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(plain.words(text))
    want = plain.targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3 and len(r.times) == r.copies
        taken[r.source] += r.taken
    assert len(got) == len(rows)
    assert all(abs(taken[s] - want[s]) <= 40 for s in sizes)
    assert [tuple(r) for r in mixing.mix(docs.repartition(7)).collect()] == [tuple(r) for r in got]
    order = mixing.training_order(docs)
    assert order.columns == docs.columns and order.count() == sum(r.copies for r in got)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_curriculum_decides_when_sources_come(spark):
    """The third source's weight grows from nothing, so it comes later than the first, whose weight falls."""
    rows = [(i, "w " * 10, "abc"[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    times: dict = {}
    for r in mixing.mix(docs).collect():
        times.setdefault(r.source, []).extend(r.times)
    mean = {s: sum(t) / len(t) for s, t in times.items()}
    assert mean["a"] < mean["b"] < mean["c"]
    assert mean["c"] == pytest.approx(2 / 3, abs=0.02)
