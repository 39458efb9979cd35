"""One function of (spark, folder) per corpus query; the folder holds the tables as Parquet."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.llm import (
    chat,
    decontamination,
    licences,
    mixing,
    personal_data,
    quality,
    secret_scan,
    simhash,
    token_files,
    token_totals,
)
from wearlytics.llm.text import stored
from wearlytics.session import run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences every document states."""
    return licences.find_licences(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.find_contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents judged under the base and the standard policy, with what each rule costs.

    ``only_rule`` is the rule that alone rejects the document, and ``only_rule_docs``
    how many documents the standard policy would gain without that rule.
    """
    entries = stored(quality.ledger(table(spark, folder, "documents")), "quality-ledger")
    costs = quality.ablation(entries, quality.STANDARD)  # one row per rule
    costs = costs.select(F.col("rule").alias("only_rule"), F.col("only_this").alias("only_rule_docs"))
    failed = F.col("failed_rules")
    judged = entries.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes(failed, quality.BASE)).alias("base_failed"),
        quality.passes(failed, quality.STANDARD).alias("kept"),
        "n_lines",
        "failed_rules",
        F.lit(quality.STANDARD.version).alias("policy"),
        quality.only_rule(failed, quality.STANDARD).alias("only_rule"),
    )
    return judged.join(F.broadcast(costs), "only_rule", "left").select(*judged.columns, "only_rule_docs")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
        for k in personal_data.BASE_KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.span_list(base), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes, and when the first copy is due."""
    return mixing.mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", F.get("times", F.lit(0)).alias("first_time")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def token_count_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens by source, language and tokenizer, kept current while the corpus is cleaned.

    First all documents are counted. Then those that repeat lines are revised to
    hold each line once, and at last those labelled toxic are taken out.
    """
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    store = run_dir(spark, "token-totals")
    token_totals.apply_batch(store, 1, token_totals.count_tokens(docs))
    token_totals.apply_batch(store, 2, token_totals.count_tokens(quality.without_repeated_lines(docs)))
    none = spark.createDataFrame([], "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint")
    token_totals.apply_batch(store, 3, none, deleted=labels.where("toxic = 1"))
    return token_totals.totals(spark, store)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files they were written to."""
    path = token_files.write_tokens(table(spark, folder, "documents"), run_dir(spark, "token-files"))
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the learned text, read back from the formatted text."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for formatted, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = chat.parsed(formatted)
                said = "".join([f"{role}\n{text}\n" for role, text in turns])
                learned = "".join([chat.unescaped(formatted[s["start"] : s["end"]]) for s in loss])
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, learned)]
                out.append((len(turns), digests[0], len(learned), digests[1], len(formatted)))
            columns = [pa.array(c) for c in zip(*out)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    made = chat.format_conversations(conversations).select("conv_id", "formatted", "loss")
    ddl = f"conv_id {made.schema['conv_id'].dataType.simpleString()}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
    return made.mapInArrow(each, ddl + "loss_sha256 string, formatted_chars bigint")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    spans = F.col("spans")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in secret_scan.KINDS
    ]
    base = F.filter(spans, lambda s: s["kind"] != "novel")
    return secret_scan.find_secrets(table(spark, folder, "documents")).select(
        "doc_id",
        *counts,
        F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
        secret_scan.span_list(spans).alias("spans"),
    )
