"""Near-duplicate documents by SimHash.

Texts get 64-bit fingerprints; fingerprints that differ in few bits are linked,
and linked documents form groups. Links are found by the generalised pigeonhole
principle: the bits are dealt into parts, correlated bits into the same part,
and each part gets a distance threshold so that any two fingerprints within the
allowed distance agree closely enough on at least one part. The parts and their
thresholds are the ones with the lowest estimated cost for these fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window as W

from wearlytics.llm.text import broadcast_if_small, stored

BITS = 64
SHINGLE = 3
MAX_DISTANCE = 3
SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

# Costs of one probing row and of comparing one candidate pair, in the same
# (arbitrary) unit; they only steer the choice of parts.
ROW_COST, PAIR_COST = 10.0, 1.0
# From this many fingerprints on, a bucket is searched by flipped bits instead of
# pair by pair: that costs a fixed number of rows for each fingerprint.
DENSE = 4000


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text, as a signed 64-bit number; 0 for a text without words."""
    words = (text or b"").translate(LOWER).split()  # splits at space and \t to \r
    if not words:
        return 0
    size = min(shingle, len(words))
    parts = map(b" ".join, zip(*[words[i:] for i in range(size)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), "<u8", len(words) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for block in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[block : block + (1 << 14)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = SHINGLE) -> DataFrame:
    """``id`` and ``fp`` of every row."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("fp", T.LongType())])
    return rows.mapInArrow(each, schema)


def bit_moments(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have bits i and j set, for all i and j.

    Each task sums over its rows; 64 x 64 sums come back, whatever the input.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(fps.view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            both += bits.T @ bits
            n += len(fps)
        cell = np.arange(BITS * BITS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(np.append(both, n))], ["cell", "n"])

    sums = prints.select("fp").mapInArrow(each, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    got = np.zeros(BITS * BITS + 1)
    for row in sums.collect():
        got[row.cell] = row.n
    return int(got[-1]), got[:-1].reshape(BITS, BITS)


def correlated_parts(both: np.ndarray, n: int, m: int) -> list[list[int]]:
    """Deal the bits into ``m`` parts of about equal size, keeping correlated bits together."""
    p = np.diag(both) / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    corr = np.abs(both / n - np.outer(p, p)) / np.outer(spread, spread)
    left, parts = list(range(BITS)), []
    for k in range(m):
        size = len(left) // (m - k)
        part = [left.pop(0)]
        while len(part) < size:
            part.append(left.pop(int(np.argmax(corr[np.ix_(left, part)].sum(axis=1)))))
        parts.append(sorted(part))
    return parts


def within(agree: np.ndarray, most: int) -> np.ndarray:
    """Chance that two fingerprints differ in at most 0, 1, ... ``most`` bits, from each bit's chance to agree."""
    exactly = np.zeros(most + 1)
    exactly[0] = 1.0
    for a in agree:
        exactly[1:] = exactly[1:] * a + exactly[:-1] * (1 - a)
        exactly[0] *= a
    return np.cumsum(exactly)


def choose_parts(n: int, both: np.ndarray, distance: int) -> list[tuple[int, int, list[int]]]:
    """Parts as (mask, threshold, bits), at the lowest estimated cost.

    Two fingerprints within ``distance`` differ by at most the threshold on some
    part if the thresholds plus one add up to ``distance`` + 1. A dynamic program
    over the parts shares that sum out; a part that gets nothing is not searched.
    """
    p = np.diag(both) / max(n, 1)
    agree = p * p + (1 - p) * (1 - p)
    best: tuple[float, list] = (float("inf"), [])
    for m in range(2, distance + 2):
        parts = correlated_parts(both, max(n, 1), m)
        plans = {0: (0.0, [])}  # by the sum shared out so far
        for part in parts:
            chance = within(agree[part], distance)
            step: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in plans.items():
                for share in range(distance + 2 - used):
                    more = 0.0
                    if share:
                        flips = sum(comb(len(part), k) for k in range(share))
                        more = ROW_COST * n * (1 + flips) + PAIR_COST * chance[share - 1] * n * n / 2
                    plan = (cost + more, [*chosen, share - 1])
                    if used + share not in step or plan[0] < step[used + share][0]:
                        step[used + share] = plan
            plans = step
        cost, thresholds = plans[distance + 1]
        if cost < best[0]:
            best = (cost, [(sum(1 << b for b in part), t, part) for part, t in zip(parts, thresholds) if t >= 0])
    return best[1]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _flips(bits: list[int], most: int) -> list[int]:
    return [_signed(sum(1 << b for b in c)) for k in range(most + 1) for c in combinations(bits, k)]


def _longs(values: list[int]) -> Column:
    """A constant array; written as text, which stays one small expression at any length."""
    return F.transform(F.split(F.lit(",".join(map(str, values))), ","), lambda v: v.cast("long"))


def links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of nodes whose fingerprints differ in at most ``distance`` bits.

    ``prints`` has one row (node, fp) per distinct fingerprint. Between close
    fingerprints of a dense bucket only enough pairs are returned to keep them
    connected.
    """
    n, both = bit_moments(prints)
    owner = probe = None
    for i, (mask, threshold, bits) in enumerate(choose_parts(n, both, distance)):
        own = prints.select("node", "fp", F.lit(i).alias("part"), F.col("fp").bitwiseAND(_signed(mask)).alias("key"))
        tried = own if not threshold else own.withColumn("flip", F.explode(_longs(_flips(bits, threshold)))).select(
            "node", "fp", "part", F.col("key").bitwiseXOR(F.col("flip")).alias("key")
        )
        owner = own if owner is None else owner.unionAll(own)
        probe = tried if probe is None else probe.unionAll(tried)

    dense = stored(owner.groupBy("part", "key").count().where(F.col("count") > DENSE).select("part", "key"), "dense")
    crowded = None
    if not dense.isEmpty():
        crowded = probe.join(broadcast_if_small(dense), ["part", "key"], "left_semi").select("node", "fp").distinct()
        owner = owner.join(broadcast_if_small(dense), ["part", "key"], "left_anti")
    a, b = owner.alias("a"), probe.alias("b")
    close = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= distance
    same = (F.col("a.part") == F.col("b.part")) & (F.col("a.key") == F.col("b.key"))
    found = a.join(b, same & (F.col("a.fp") < F.col("b.fp")) & close).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")
    )
    return found if crowded is None else found.unionAll(_links_by_flips(crowded, distance))


def _links_by_flips(prints: DataFrame, distance: int) -> DataFrame:
    """Links that connect all close fingerprints, without comparing pairs.

    Two fingerprints are within ``distance`` if flipping up to half of it in one
    and the rest in the other gives the same value. All that reach a value are
    linked to the smallest of those that reach it with the fewer flips.
    """
    few, many = distance // 2, distance - distance // 2
    bits = list(range(BITS))
    near = sum(comb(BITS, k) for k in range(few + 1))
    at = W.partitionBy("value")
    reached = prints.select("node", F.posexplode(_longs(_flips(bits, many))).alias("i", "flip"), "fp").select(
        "node", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"), (F.col("i") < near).alias("near")
    )
    return (
        reached.withColumn("a", F.min(F.when(F.col("near"), F.col("node"))).over(at))
        .where(F.col("a") < F.col("node"))
        .select("a", F.col("node").alias("b"))
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``edges`` (a, b).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Each round is
    written to shared storage; the rounds grow with the logarithm of the size.
    """
    def hand_over(pairs: DataFrame) -> DataFrame:
        """Each neighbour ``v`` of ``u`` with the smallest of u's neighbours and u itself."""
        least = pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        return pairs.join(least, "u")

    def state(pairs: DataFrame) -> tuple:
        """Equal for equal sets of pairs."""
        return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    edges = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = hand_over(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = hand_over(large)
        nxt = small.select(F.col("v").alias("u"), F.col("low").alias("v")).unionAll(
            small.select("u", F.col("low").alias("v"))
        )
        nxt = stored(nxt.where("u <> v").distinct(), "links")
        if state(nxt) == state(edges):
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        edges = nxt


def near_duplicates(
    docs: DataFrame,
    distance: int = MAX_DISTANCE,
    shingle: int = SHINGLE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document's fingerprint and group: one row per input row.

    Columns: the id; ``fp`` (signed 64-bit); ``component_id``, the smallest id
    that can be reached over links of at most ``distance`` differing bits, the
    document itself included. Equal texts share a fingerprint and are one node
    of the search, however many they are. Texts without words (NULL too) have
    fingerprint 0 and are linked like any other. A row with a NULL id joins the
    group of its text; if no row of the group has an id, component_id is NULL.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    prints = stored(rows.groupBy("fp").agg(F.min("id").alias("node")).where("node IS NOT NULL"), "distinct-fingerprints")
    # An id shared by different texts joins them, so it is a node of its own.
    roots = components(links(prints, distance))
    groups = stored(
        prints.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id")), "groups"
    )
    return rows.join(groups, "fp", "left").select(F.col("id").alias(id_col), "fp", "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The document with the smallest id of every group, with all its columns.

    Rows with a NULL id stay: no other row can be named in their place.
    """
    found = near_duplicates(docs, id_col=id_col, **options)
    extra = stored(found.where(F.col(id_col) > F.col("component_id")).select(F.col(id_col).alias("__x")).distinct(), "copies")
    return docs.join(broadcast_if_small(extra), F.col(id_col) == F.col("__x"), "left_anti")
