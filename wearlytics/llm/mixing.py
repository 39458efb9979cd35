"""Mixing sources to target weights along a training schedule.

Each source class has a weight that changes over training time (0 to 1). The
integral of the weight is the source's share of all words; inverting the
cumulative demand gives every document the time at which it is due. Documents
sorted by that time follow the schedule.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from wearlytics.llm.text import stored, words

Knots = Sequence[tuple[float, float]]

# Weight over time for the first, second, third source and so on in turn, as
# (time, weight) points joined by straight lines. They integrate to 5, 2 and 1.
CURRICULUM: tuple[Knots, ...] = (
    ((0.0, 6.0), (1.0, 4.0)),
    ((0.0, 2.0), (1.0, 2.0)),
    ((0.0, 0.0), (0.5, 1.0), (1.0, 2.0)),
)
MAX_EPOCHS = 3
DOCS_PER_BUCKET = 4000


def _integral(knots: Knots) -> float:
    return sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(knots, knots[1:]))


def source_targets(totals: DataFrame, weights: Sequence[float], max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source; ``totals`` has source and source_size, one row per source.

    Sources in code-point order (NULL last) take the weights in turn and share
    the sum of all sizes. No target exceeds ``max_epochs`` times its source; the
    excess goes to the others by weight. The level at which that settles comes
    from one pass over the sources ordered by the level at which each is full.
    The windows span one row per source, not per document.
    """
    by_name = W.orderBy(F.col("source").isNull(), "source")
    k = F.row_number().over(by_name) - 1
    df = totals.withColumn("cls", k % len(weights))
    df = df.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("cls") + 1))
    df = df.withColumn("cap", F.lit(float(max_epochs)) * F.col("source_size"))
    full_at = F.col("cap") / F.col("weight")
    order = W.orderBy("full_at", F.col("source").isNull(), "source")
    everything = W.partitionBy()
    df = df.withColumn("full_at", full_at)
    df = df.withColumn("before", F.sum("cap").over(order) - F.col("cap"))
    df = df.withColumn("left", F.sum("weight").over(everything) - F.sum("weight").over(order) + F.col("weight"))
    level = (F.sum("source_size").over(everything) - F.col("before")) / F.col("left")
    df = df.withColumn("level", level)
    settled = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(settled, F.lit(math.inf)) * F.col("weight"))
    return df.select("source", "source_size", "cls", target.alias("target"))


def due_time(share: Column, cls: Column, curriculum: Sequence[Knots]) -> Column:
    """The time by which a source of class ``cls`` has been asked for ``share`` of its words."""
    classes = []
    for knots in curriculum:
        whole, done, parts = _integral(knots), 0.0, []
        for (t0, w0), (t1, w1) in zip(knots, knots[1:]):
            slope = (w1 - w0) / (t1 - t0)
            row = {"t": t0, "done": done / whole, "w": w0, "slope": slope, "whole": whole}
            parts.append(F.struct(*[F.lit(float(v)).alias(n) for n, v in row.items()]))
            done += (t1 - t0) * (w0 + w1) / 2
        classes.append(F.array(*parts))
    part = F.element_at(F.filter(F.element_at(F.array(*classes), cls + 1), lambda p: p["done"] <= share), -1)
    rest = (share - part["done"]) * part["whole"]
    root = F.sqrt(F.greatest(part["w"] * part["w"] + 2 * part["slope"] * rest, F.lit(0.0)))
    return F.when(rest <= 0, part["t"]).otherwise(part["t"] + 2 * rest / (part["w"] + root))


def mix(
    docs: DataFrame,
    curriculum: Sequence[Knots] = CURRICULUM,
    max_epochs: int = MAX_EPOCHS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    shuffled_by: Sequence[str] | None = None,
) -> DataFrame:
    """Decide how often, and when, each document is trained on.

    One row per input row: id, source, size (words), source_size, target (the
    source's), copies (0 to ``max_epochs``), taken (words, repeats counted) and
    times (when each copy is due), sorted by the first of them. Whole documents
    are taken in a fixed shuffled order of the source (by a hash of id and text, or of
    the columns ``shuffled_by``), again from the start if
    the target exceeds the source, until the target is reached to within half a
    document. NULL text has size 0; a NULL source is a source of its own;
    repeated rows are separate documents; an empty table gives an empty result.

    The running total within a source is taken in two steps, over hash ranges
    of its documents and within each range, so no task holds a whole source.
    """
    sizes = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.size(words(F.col(text_col))).cast("long").alias("size"),
            F.xxhash64(*(shuffled_by or (id_col, text_col))).alias("h"),
        ),
        "mixing",
    )
    bits = max(1, min(40, math.ceil(math.log2(sizes.count() / DOCS_PER_BUCKET + 1))))
    sizes = sizes.withColumn("bucket", F.shiftright("h", 64 - bits))
    ranges = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("range_size"))
    per_source = W.partitionBy("source")
    ranges = ranges.withColumn("before", F.sum("range_size").over(per_source.orderBy("bucket")) - F.col("range_size"))
    totals = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(totals, [_integral(k) for k in curriculum], max_epochs)
    plan = (
        ranges.alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("r.source", "r.bucket", "r.before", "t.source_size", "t.cls", "t.target")
    )
    within = W.partitionBy("source", "bucket").orderBy("h", "id", "size").rowsBetween(W.unboundedPreceding, 0)
    df = sizes.withColumn("upto", F.sum("size").over(within))
    df = df.alias("d").join(
        plan.alias("p"),
        F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.bucket") == F.col("p.bucket")),
    )
    start = F.col("before") + F.col("upto") - F.col("size")
    room = (F.col("target") - start - F.col("size") / 2) / F.nullif("source_size", F.lit(0))
    copies = F.coalesce(F.greatest(F.lit(0), F.least(F.lit(max_epochs), F.ceil(room))), F.lit(0)).cast("int")
    df = df.select(
        "d.id", "d.source", "size", "source_size", "target", "cls", start.alias("start"), copies.alias("copies")
    )
    # The share of the target that has been asked for when each copy starts.
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda k: F.least(F.lit(1.0), (k * F.col("source_size") + F.col("start")) / F.nullif("target", F.lit(0.0))),
    )
    times = F.transform(F.slice(shares, F.lit(1), F.col("copies")), lambda s: due_time(s, F.col("cls"), curriculum))
    return df.select(
        F.col("id").alias(id_col),
        F.col("source").alias(source_col),
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
        times.alias("times"),
    ).sort(F.get("times", F.lit(0)).asc_nulls_last(), id_col)


def training_order(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents of the mix in training order, with their own columns, repeated as often as taken.

    Documents must have distinct ids that are not NULL.
    """
    due = mix(docs, id_col=id_col, **options).where("copies > 0").select(
        F.col(id_col).alias("__id"), F.explode("times").alias("__due")
    )
    return docs.join(due, F.col(id_col) == F.col("__id")).sort("__due", "__id").select(*docs.columns)
