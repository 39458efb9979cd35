"""From raw documents to a training file, in five stages.

Each stage is a function of (spark, docs, folder) that works on what the one
before it kept, read from files; the folder holds the other tables as Parquet.
``run`` writes the result of every stage to shared storage, where the next one
reads it, so a lost executor costs at most the stage at hand. All stages but the
last return the columns of ``documents``.

Every row is a document of its own: NULL ids stay apart, and rows that share an id
are judged one by one. Of equal texts, the one with the smallest id stays, NULL
first, then the first in the files. NULL and empty texts fail the quality rules.
An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.llm import decontamination, mixing, quality, simhash, token_files
from wearlytics.llm.text import row_key, stored
from wearlytics.session import run_dir

KEY = "__key"  # tells rows apart within a stage


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the standard quality policy."""
    return quality.passing(docs, quality.STANDARD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.one_of_each(docs.withColumn(KEY, row_key()), id_col=KEY).drop(KEY)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.without_contaminated(docs.withColumn(KEY, row_key()), items, id_col=KEY).drop(KEY)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights: documents in training order, repeated as often as taken."""
    keyed = docs.withColumn(KEY, row_key())
    return mixing.training_order(keyed, id_col=KEY, shuffled_by=("doc_id", "text")).drop(KEY)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token ids of all documents in training order; return what was written, by document.

    Training order is the order of the rows in the files of the stage before.
    """
    part = F.regexp_extract("_metadata.file_name", "part-(\\d+)", 1).cast("long")
    rows = docs.select("doc_id", "text", part.alias("file"), F.col("_metadata.row_index").alias("row"))
    path = token_files.write_tokens(rows, run_dir(spark, "training-tokens"), order=("file", "row"))
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
