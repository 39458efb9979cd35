"""Store a corpus as compressed token ids, in a chosen order, and read it back.

The stored table has one row per block of about two million ids: the block's
bytes (see ``codec``), the documents in it and their lengths. Documents stay
whole, so every block can be read on its own, on any machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window as W

from wearlytics.llm import codec
from wearlytics.llm.text import broadcast_if_small
from wearlytics.llm.tokens import TOKENIZER, encoder
from wearlytics.sources.tables import write_table

BLOCK_IDS = 1 << 21
END_ID = 0


def write_tokens(
    docs: DataFrame,
    path: str,
    order: Sequence[str | Column] = ("doc_id",),
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
    tokenizer_dir: str | None = None,
    tokenizer: str = TOKENIZER,
) -> str:
    """Write the ids of every whole text, each followed by ``end_id``, to the new folder ``path``.

    Documents follow each other by ``order``; equal ones by a hash of the text,
    so repeated runs agree. NULL or empty text gives the end id alone. NULL ids
    and repeated rows are kept; an empty table gives an empty folder. A document
    longer than a block has a block of its own.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(*order).alias("place")
    ).sort("place", F.xxhash64("text"))
    rows = rows.select("id", "text")
    id_type = pa.schema([("id", _arrow_type(rows))]).field(0).type
    end = np.array([end_id], "<u4").tobytes()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        ids: list = []
        held: list[bytes] = []
        size = number = 0

        def block() -> pa.RecordBatch:
            data = codec.encode(np.frombuffer(b"".join(held), "<u4"))
            lengths = [len(h) // 4 for h in held]
            columns = [[part], [number], [sum(lengths)], [ids], [lengths], [data]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        names = ["part", "block", "n_tokens", "doc_ids", "lengths", "data"]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(id_type), pa.list_(pa.int32()), pa.binary()]
        for batch in batches:
            texts = (t.as_py() for t in batch.column(1))
            for doc_id, found in zip(batch.column(0), encoder(tokenizer_dir, tokenizer).encode(texts)):
                if size and size + len(found) // 4 >= BLOCK_IDS:
                    yield block()
                    ids, held, size, number = [], [], 0, number + 1
                ids.append(doc_id.as_py())
                held.append(found + end)
                size += len(held[-1]) // 4
        if held:
            yield block()

    schema = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("block", T.IntegerType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(rows.schema["id"].dataType)),
            T.StructField("lengths", T.ArrayType(T.IntegerType())),
            T.StructField("data", T.BinaryType()),
        ]
    )
    return write_table(rows.mapInArrow(each, schema), path)


def _arrow_type(rows: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(rows.schema["id"].dataType)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included. A
    damaged block fails the read rather than giving wrong ids.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.select("part", "block", "n_tokens")
    # Running totals over the parts, of which there is one per writing task, and then within each part.
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))
    upto = F.sum("n_tokens").over(W.partitionBy("part").orderBy("block"))
    starts = (
        sizes.withColumn("upto", upto)
        .join(parts, "part")
        .select("part", "block", (F.col("before") + F.col("upto") - F.col("n_tokens")).alias("start"))
    )
    rows = blocks.join(broadcast_if_small(starts), ["part", "block"]).select("doc_ids", "lengths", "start", "data")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc_ids, lengths, start, data = (c[i] for c in batch.columns)
                raw = codec.decode(data.as_py()).tobytes()
                n = lengths.values.to_numpy().astype(np.int64)
                ends = np.cumsum(n)
                ids = [raw[4 * a : 4 * b] for a, b in zip((ends - n).tolist(), ends.tolist())]
                at = pa.array(start.as_py() + ends - n)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, at, pa.array(n), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"]
                )

    schema = T.StructType(
        [
            T.StructField("doc_id", blocks.schema["doc_ids"].dataType.elementType),
            T.StructField("start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    return rows.mapInArrow(each, schema)
