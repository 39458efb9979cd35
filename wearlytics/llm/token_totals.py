"""Token totals by source, language and tokenizer, kept current by signed changes.

A batch of new, revised or deleted documents is turned into signed rows: what a
document counted before is taken back, what it counts now is added. Totals are
sums of such rows, so they are never counted anew.

Store layout under one folder: every run of a batch writes the signed rows of
each document to ``changes/run=R/bucket=B`` and their sums to ``totals/run=R``,
and at last adds a line (batch, run, digest of the signed rows) to ``commits``.
Readers take the latest committed run of each batch, so a run that broke off
counts for nothing and a batch that runs again takes the place of its earlier
run. Nothing is overwritten. The bucket follows from the document's id, so that a
small batch looks up what its documents counted before in a few files only.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearlytics.llm.text import broadcast_if_small, stored
from wearlytics.llm.tokens import TOKENIZER, encoder
from wearlytics.sources.tables import write_table

GROUP = ("source", "lang", "tokenizer")
BUCKETS = 64
NO_ID = -1  # the bucket of rows without an id, which are never looked up
CHANGES = (
    "doc_id {id}, source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint, "
    "run string, bucket int"
)
TOTALS = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint, added_tokens bigint, run string"
COMMITS = "batch bigint, run string, digest bigint"


class ChangedBatch(ValueError):
    """An earlier batch came again with other content, after later ones had built on it."""


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None, tokenizer: str = TOKENIZER) -> DataFrame:
    """doc_id, source, lang, tokenizer and n_tokens of every whole text; NULL text has none."""
    rows = docs.select("doc_id", F.col("source").cast("string"), F.col("lang").cast("string"), "text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in batch.column(3))
            sizes = [len(ids) // 4 for ids in encoder(tokenizer_dir, tokenizer).encode(texts)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sizes, pa.int64())], ["doc_id", "source", "lang", "n_tokens"]
            )

    schema = T.StructType([*rows.schema.fields[:3], T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(each, schema).withColumn("tokenizer", F.lit(tokenizer))


def _bucket(doc_id: Column) -> Column:
    return F.when(doc_id.isNull(), NO_ID).otherwise(F.pmod(F.xxhash64(doc_id), F.lit(BUCKETS)).cast("int"))


def _digest(rows: DataFrame) -> int:
    """A number that is the same for the same rows in any order."""
    one = F.shiftrightunsigned(F.xxhash64("doc_id", *GROUP, "n_docs", "n_tokens"), 1).cast("decimal(38,0)")
    return int(rows.agg(F.coalesce(F.sum(one), F.lit(0)) % (1 << 62)).first()[0])


def _stored(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The rows under ``path``, none if nothing has been written yet."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def _committed(spark: SparkSession, store: str, table: str, ddl: str, before: int | None = None) -> DataFrame:
    """Rows of ``table`` from the latest run of each batch, or of those numbered under ``before``."""
    log = _stored(spark, f"{store}/commits", COMMITS)
    if before is not None:
        log = log.where(F.col("batch") < before)
    latest = log.groupBy("batch").agg(F.max("run").alias("run")).select("run")
    return _stored(spark, f"{store}/{table}", ddl).join(broadcast_if_small(latest), "run").drop("run")


def apply_batch(
    store: str,
    batch: int,
    counted: DataFrame,
    deleted: DataFrame | None = None,
) -> None:
    """Bring the totals in folder ``store`` up to date with one batch.

    ``counted`` has new and revised documents as ``count_tokens`` gives them;
    ``deleted`` has the doc_id of documents that are gone. Batches are numbered
    in the order in which they happened; a batch that failed or is repeated runs
    again under its number. A document counts once per tokenizer: a row replaces
    what earlier batches counted for the same doc_id and tokenizer. A deletion
    takes back what all tokenizers counted; a document both deleted and counted
    in one batch is counted. NULL sources and languages are groups of their own.
    Rows with a NULL doc_id cannot be revised and always add to the totals;
    repeated rows with one doc_id count as the row with the most tokens, then the
    greatest source and language.

    Of earlier batches, only the ids and counts in the buckets of this batch's
    documents are read. An earlier batch may run again after later ones if it holds
    the same as before; otherwise ``ChangedBatch`` is raised and the totals stay.
    """
    spark = counted.sparkSession
    counted = stored(counted, "token-counts")  # read several times below; the texts are tokenized once
    id_type = counted.schema["doc_id"].dataType.simpleString()
    ids_known = counted.where("doc_id IS NOT NULL")
    now = ids_known.groupBy("doc_id", "tokenizer").agg(F.max(F.struct("n_tokens", "source", "lang")).alias("x"))
    now = now.select("doc_id", "x.source", "x.lang", "tokenizer", F.lit(1).cast("long").alias("n_docs"), "x.n_tokens")
    nameless = counted.where("doc_id IS NULL").select(
        "doc_id", "source", "lang", "tokenizer", F.lit(1).cast("long").alias("n_docs"), "n_tokens"
    )
    named = ids_known.select("doc_id")
    if deleted is not None:
        deleted = deleted.select(F.col("doc_id").cast(id_type)).where("doc_id IS NOT NULL").distinct()
        named = named.union(deleted)
    buckets = [r[0] for r in named.select(_bucket(F.col("doc_id"))).distinct().collect()]  # at most BUCKETS numbers
    past = _committed(spark, store, "changes", CHANGES.format(id=id_type), before=batch)
    standing = (
        past.where(F.col("bucket").isin(buckets))
        .groupBy("doc_id", *GROUP)
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        .where("n_docs <> 0")
    )
    gone = now.select("doc_id", "tokenizer")
    if deleted is not None:
        every = standing.join(deleted, "doc_id", "left_semi")
        gone = gone.union(every.select("doc_id", "tokenizer")).distinct()
    taken_back = standing.join(gone, ["doc_id", "tokenizer"], "left_semi").select(
        "doc_id", *GROUP, (-F.col("n_docs")).alias("n_docs"), (-F.col("n_tokens")).alias("n_tokens")
    )
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    signed = now.unionByName(nameless).unionByName(taken_back).withColumn("bucket", _bucket(F.col("doc_id")))
    path = write_table(signed.hint("rebalance", F.col("bucket")), f"{store}/changes/run={run}", ("bucket",))
    written = spark.read.schema(CHANGES.format(id=id_type)).parquet(path)
    digest = _digest(written)
    log = _stored(spark, f"{store}/commits", COMMITS)
    if not log.where(F.col("batch") > batch).isEmpty():
        last = log.where(F.col("batch") == batch).sort(F.desc("run")).first()
        if last is None or last.digest != digest:
            raise ChangedBatch(f"batch {batch} differs from what later batches have built on; give it a new number")
    sums = written.groupBy(*GROUP).agg(
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.greatest("n_tokens", F.lit(0))).alias("added_tokens"),
    )
    write_table(sums, f"{store}/totals/run={run}")
    spark.createDataFrame([(batch, run, digest)], COMMITS).coalesce(1).write.mode("append").parquet(f"{store}/commits")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens that count now, and tokens ever added, by source, language and tokenizer."""
    sums = [F.sum(c).alias(c) for c in ("n_docs", "n_tokens", "added_tokens")]
    return _committed(spark, store, "totals", TOTALS).groupBy(*GROUP).agg(*sums)
