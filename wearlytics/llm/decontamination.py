"""Find documents that contain benchmark items.

Items are short and documents long, so the two are compared by containment: the
share of an item's five-word shingles that a document holds. Each item has a
MinHash sketch just long enough that a document holding the required share of
the item must hold part of the sketch. Items are partitioned by size, and a
document is checked exactly against those partitions alone whose sketches it met;
documents that met none are done after one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from wearlytics.llm.text import broadcast_if_small, stored, with_shingles

CONTAINMENT = 0.8


def item_sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Sketch hashes of all items; ``items`` has item_id, h, n (the item's shingles) and size_class.

    An item may lack n - ceil(containment * n) shingles and still count. Its sketch
    has one hash more, the smallest ones of the item (bottom-k MinHash). Each hash
    comes once, with the bits of all size classes that have it in a sketch.
    """
    # The small difference keeps a product such as 0.55 * 100 from being rounded up to the next whole number.
    needed = F.ceil(F.lit(containment) * F.col("n") - F.lit(1e-9))
    order = W.partitionBy("item_id").orderBy("h")
    return (
        items.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= F.col("n") - needed + 1)
        .groupBy("h")
        .agg(F.bit_or("size_class").alias("classes"))
    )


def find_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: float = CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Columns: the two ids, n_shingles (of the item), n_found (in the document) and
    containment, at least ``containment``. Words are compared in lower case.
    A text of fewer than five words (NULL and empty ones too) has no shingles: as
    an item it is never found, as a document it is clean. Rows sharing an id are
    judged as one document or item; a row with a NULL id is left out, as no
    result could name it.

    Only shingles travel, never texts, and each is met by at most one row of the
    sketch table, so a passage shared by a third of the documents adds one row
    per document. The sketch and item tables are broadcast only if their counted
    rows are few.
    """
    items = with_shingles(
        benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("__it")).where(
            "item_id IS NOT NULL"
        ),
        "__it",
        "sh",
    )
    shingles = items.select("item_id", F.explode_outer("sh").alias("h")).where("h IS NOT NULL").distinct()
    sizes = shingles.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    # The class of the items with 2^c to 2^(c+1)-1 shingles is bit c.
    sizes = sizes.withColumn("size_class", F.expr("shiftleft(1L, cast(floor(log2(n)) AS int))"))
    shingles = stored(shingles.join(sizes, "item_id"), "benchmark-shingles")
    sketches = stored(item_sketches(shingles, containment), "benchmark-sketches")

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("__dt")).where("doc_id IS NOT NULL")
    probes = with_shingles(texts, "__dt", "sh").select("doc_id", F.explode_outer("sh").alias("h"))
    met = probes.join(broadcast_if_small(sketches), "h")
    candidates = stored(met.groupBy("doc_id").agg(F.bit_or("classes").alias("classes")), "candidates")
    suspects = texts.join(broadcast_if_small(candidates), "doc_id")
    found = (
        with_shingles(suspects, "__dt", "sh")
        .select("doc_id", "classes", F.explode_outer("sh").alias("h"))
        .join(broadcast_if_small(shingles), "h")
        .where(F.col("classes").bitwiseAND(F.col("size_class")) != 0)
        .groupBy("doc_id", "item_id", "n")
        .agg(F.count_distinct("h").alias("n_found"))
    )
    share = F.col("n_found") / F.col("n")
    return found.where(share >= containment).select(
        F.col("doc_id").alias(id_col),
        F.col("item_id").alias(item_id_col),
        F.col("n").alias("n_shingles"),
        "n_found",
        share.alias("containment"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    pairs = find_contaminated(docs, benchmark, id_col=id_col, **options)
    bad = stored(pairs.select(F.col(id_col).alias("__bad")).distinct(), "contaminated")
    return docs.join(broadcast_if_small(bad), F.col(id_col) == F.col("__bad"), "left_anti")
