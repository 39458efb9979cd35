"""Mine hard negatives: vectors of another label that are close to an anchor, but not as close as its positives.

Scores are inner products of vectors of whole numbers. For each anchor the best
rows of its own label are its positives; each positive opens a window of scores
somewhat below its own, and the best rows of other labels in that window are the
negatives.

All searches are threshold joins. Rows are dealt into blocks; every block has an
index that leaves out the last dimensions of each row as long as they alone
cannot reach the threshold. Partial scores are added up over the index, and
pairs that the norms of the remaining dimensions cannot lift to the threshold are
dropped. A window starts at a threshold taken from the scores in one block and is
searched again at a lower one until it is full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window as W

from wearlytics.llm.text import stored

SCALE = 256
# Scaled components are held within this bound, so that sums of products stay exact in doubles.
LARGEST = float(1 << 23)
BLOCK_ROWS = 1 << 14
PAIRS_AT_ONCE = 1 << 20
SEGMENT = 16  # dimensions that are added up together
OPEN = 1 << 60  # beyond any score


def whole_vectors(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``id``, ``label`` and ``vec``, each component multiplied by ``scale`` and rounded down.

    Rows with a NULL id or label, or with a vector that is NULL or has a component
    that is NULL or not finite, are left out. Shorter vectors are filled up with zeros.
    """
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform(
        "v", lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * scale))).cast("int")
    )
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"))
    rows = stored(rows.where("id IS NOT NULL AND label IS NOT NULL").where(finite).select("id", "label", scaled.alias("vec")), "vectors")
    longest = rows.agg(F.max(F.size("vec"))).first()[0] or 1
    return rows.withColumn("vec", F.concat("vec", F.array_repeat(F.lit(0), longest - F.size("vec"))))


def _tails(m: np.ndarray) -> np.ndarray:
    """Per row, the norm of the dimensions from each segment on, and 0 behind the last one."""
    squares = np.add.reduceat(m * m, range(0, m.shape[1], SEGMENT), axis=1)
    tails = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])
    return np.hstack([tails, np.zeros((len(m), 1))])


def reaching(queries: np.ndarray, rows: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs (query, row, score) whose score is at least the query's floor."""
    heavy_first = np.argsort(-np.square(rows).sum(axis=0), kind="stable")
    q, x = queries[:, heavy_first], rows[:, heavy_first]
    rest_q, rest_x = _tails(q), _tails(x)
    segments = rest_x.shape[1] - 1
    # Floors are whole numbers, so half of one covers the rounding of the norms.
    lowest = floors.min() - 0.5
    indexed = (rest_x[:, :-1] * rest_q[:, :-1].max(axis=0) >= lowest).sum(axis=1)
    by = np.argsort(-indexed, kind="stable")
    x, rest_x, indexed = x[by], rest_x[by], indexed[by]
    scores = np.zeros((len(q), len(x)))
    for s in range(segments):
        listed, dims = np.searchsorted(-indexed, -s), slice(s * SEGMENT, (s + 1) * SEGMENT)
        scores[:, :listed] += q[:, dims] @ x[:listed, dims].T
    most = scores + rest_q[:, indexed] * rest_x[np.arange(len(x)), indexed]
    i, j = np.nonzero(most >= floors[:, None] - 0.5)
    found = scores[i, j]
    for s in range(segments):
        left_out, dims = indexed[j] <= s, slice(s * SEGMENT, (s + 1) * SEGMENT)
        found[left_out] += np.einsum("ij,ij->i", q[i[left_out], dims], x[j[left_out], dims])
    enough = found >= floors[i]
    return i[enough], by[j[enough]], found[enough].astype(np.int64)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1).astype(float)


def _search_blocks(rows: DataFrame, asked: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows of every window, within each block.

    ``rows`` and ``asked`` share the columns block and part; ``asked`` has an anchor's
    id, label, vec and windows (w, floor, high).
    """

    def each(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[list] = [[], [], [], []]
        if rows.num_rows and asked.num_rows:
            rows = rows.sort_by("id")  # so that the lower place wins a tie
            x, q = _matrix(rows["vec"]), _matrix(asked["vec"])
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            anchors, own = asked["id"].to_numpy(), asked["label"].to_numpy()
            windows = asked["windows"].to_pylist()
            floors = np.array([min(w["floor"] for w in ws) for ws in windows], float)
            step = max(1, PAIRS_AT_ONCE // len(x))
            for at in range(0, len(q), step):
                i, j, score = reaching(q[at : at + step], x, floors[at : at + step])
                i += at
                fits = ((labels[j] == own[i]) == same_label) & (ids[j] != anchors[i])
                i, j, score = i[fits], j[fits], score[fits]
                order = np.lexsort((j, -score, i))
                i, j, score = i[order], j[order], score[order]
                ends = np.searchsorted(i, np.arange(at, min(at + step, len(q)) + 1))
                for a, (start, end) in enumerate(zip(ends, ends[1:]), at):
                    falling = -score[start:end]
                    for w in windows[a]:
                        first = start + np.searchsorted(falling, -w["high"])
                        last = start + np.searchsorted(falling, -w["floor"], side="right")
                        for n in range(first, min(first + k, last)):
                            for column, value in zip(out, (anchors[a], w["w"], ids[j[n]], score[n])):
                                column.append(value)
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(out, types)], ["anchor", "w", "id", "score"])

    id_type = rows.schema["id"].dataType
    arrow_id = pa.int32() if isinstance(id_type, T.IntegerType) else pa.string() if isinstance(id_type, T.StringType) else pa.int64()
    types = [arrow_id, pa.int32(), arrow_id, pa.int64()]
    schema = T.StructType(
        [
            T.StructField("anchor", id_type),
            T.StructField("w", T.IntegerType()),
            T.StructField("id", id_type),
            T.StructField("score", T.LongType()),
        ]
    )
    key = ("block", "part")
    return rows.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(each, schema)


class Blocks:
    """Rows to search and anchors to search for, both dealt by a hash of their ids."""

    def __init__(self, rows: DataFrame, anchors: DataFrame, block_rows: int = BLOCK_ROWS):
        self.anchors = anchors
        self.blocks = -(-rows.count() // block_rows) or 1
        self.parts = -(-anchors.count() // block_rows) or 1
        self.rows = rows.withColumn("block", self._dealt("id", self.blocks))

    @staticmethod
    def _dealt(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    def _search(self, windows: DataFrame, same_label: bool, k: int, everywhere: bool) -> DataFrame:
        asked = windows.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("w", "floor", "high")).alias("windows"))
        asked = self.anchors.join(asked, "id")
        if not everywhere:
            asked = asked.withColumn("block", self._dealt("id", self.blocks)).withColumn("part", F.lit(0))
            return _search_blocks(self.rows.withColumn("part", F.lit(0)), asked, same_label, k)
        asked = asked.withColumn("part", F.pmod(F.hash("id"), F.lit(self.parts))).withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(self.blocks - 1)))
        )
        rows = self.rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(self.parts - 1))))
        found = _search_blocks(rows, asked, same_label, k)
        best = W.partitionBy("anchor", "w").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    def first_in_windows(self, windows: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The best ``k`` rows of each window over all blocks: anchor, w, id, score and rank from 1.

        ``windows`` has anchor, w, low and high, both included. The first threshold
        is the best score that the window has in the anchor's own block; a window
        that this leaves short is searched again from the k-th best score in that
        block, which k rows are known to reach, or from its lower end.
        """
        own = self._search(windows.withColumn("floor", F.col("low")), same_label, k, everywhere=False)
        seen = own.groupBy("anchor", "w").agg(
            F.max("score").alias("best"), F.when(F.count("*") >= k, F.min("score")).alias("sure")
        )
        windows = stored(
            windows.join(seen, ["anchor", "w"], "left").select(
                *windows.columns, F.coalesce("best", "low").alias("floor"), F.coalesce("sure", "low").alias("sure")
            ),
            "windows",
        )
        found = stored(self._search(windows, same_label, k, everywhere=True), "found")
        full = found.groupBy("anchor", "w").agg(F.max("rank").alias("n")).where(F.col("n") >= k)
        short = stored(
            windows.where("sure < floor").join(full, ["anchor", "w"], "left_anti").withColumn("floor", F.col("sure")), "short"
        )
        if short.isEmpty():
            return found
        again = self._search(short, same_label, k, everywhere=True)
        return stored(found.join(short, ["anchor", "w"], "left_anti").unionByName(again), "found")


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_pct: int = 50,
    most_pct: int = 95,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The hardest negatives of every anchor and positive, one row each.

    Anchors are the rows whose ``id`` meets ``is_anchor``. Their positives are the
    best ``positives`` other rows of their label; the negatives of a positive are
    the best ``negatives`` rows of other labels that score from ``least_pct`` to
    ``most_pct`` per cent of the positive's score. Ties go to the smaller id. Where
    there are fewer rows, all are taken; a positive without negatives gives no row.

    See ``whole_vectors`` for rows that take no part. Rows sharing an id are rows of
    their own, but never each other's positives; as anchors, the one with the
    greatest label and vector stands for them. An empty table gives no rows.
    """
    rows = whole_vectors(vectors, id_col, label_col, vector_col)
    chosen = rows.where(is_anchor).groupBy("id").agg(F.max(F.struct("label", "vec")).alias("row")).select("id", "row.*")
    blocks = Blocks(rows, stored(chosen, "anchors"), block_rows)
    everything = blocks.anchors.select(
        F.col("id").alias("anchor"), F.lit(0).alias("w"), F.lit(-OPEN).alias("low"), F.lit(OPEN).alias("high")
    )
    near = blocks.first_in_windows(everything, True, positives).select(
        "anchor", F.col("rank").alias("w"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )

    def hundredth(whole: Column) -> Column:
        """``whole`` / 100, rounded down, in whole numbers."""
        return ((whole - F.pmod(whole, F.lit(100))) / 100).cast("long")

    score = F.col("positive_score")
    windows = near.select(
        "anchor", "w", (-hundredth(score * -least_pct)).alias("low"), hundredth(score * most_pct).alias("high")
    ).where("low <= high")
    return (
        blocks.first_in_windows(windows, False, negatives)
        .withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        .join(near, ["anchor", "w"])
        .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
