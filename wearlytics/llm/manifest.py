"""A Merkle manifest: one digest for a whole dataset, and a proof for every document.

Every document is a leaf. Within its source, each run of 16 leaves in id order
is hashed to a node, each run of 16 nodes to a node above, and so on until one
is left, the source's subroot; the subroots are hashed to the root in the same
way. Whoever holds the root can check any single document with the digests that
stand beside it on its way up, without the other documents.

Digests are SHA-256 as lower-case hexadecimal text; a node's digest is that of
its children's digests joined together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from wearlytics.llm.text import broadcast_if_small, stored

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SLOTS = [f"slot{k}" for k in range(FANOUT)]


def leaf_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: per column its length in bytes, a colon and its text, or a dash for NULL."""
    texts = [c.cast("string") for c in columns]
    told = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*told), 256)


def digest_of(digests: Sequence[Column]) -> Column:
    """Digest of several digests joined together; NULL ones are left out."""
    return F.sha2(F.concat_ws("", *digests), 256)


def numbered(rows: DataFrame, order: Sequence[str], job: str) -> DataFrame:
    """``rows`` with ``pos``, their place from 0 within ``family`` by ``order``, and ``size``, the family's rows.

    The rows are sorted over the cluster and written; a row's place follows from
    its place in its file and the number of rows in the files before. So a
    family may hold any share of the rows, and only one row per family and file
    goes through a window.
    """
    written = stored(rows.sort("family", *order), job).select(
        "*",
        F.regexp_extract("_metadata.file_name", "part-(\\d+)", 1).cast("long").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    counts = written.groupBy("family", "file").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    family = W.partitionBy("family")
    starts = counts.select(
        F.col("family").alias("__family"),
        F.col("file").alias("__file"),
        (F.sum("n").over(family.orderBy("file")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(family).alias("size"),
    )
    starts = broadcast_if_small(stored(starts, f"{job}-starts"))
    here = (F.col("file") == F.col("__file")) & F.col("family").eqNullSafe(F.col("__family"))
    return written.join(starts, here).select(*rows.columns, (F.col("row") + F.col("shift")).alias("pos"), "size")


def tree(nodes: DataFrame, job: str) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes`` (family, pos, size, digest and any others), and the top node of each family.

    A level has one row per run of 16 nodes, with its children spread over 16
    columns. A family that is down to one node passes it on unchanged.
    """
    levels: list[DataFrame] = []
    most = nodes.agg(F.max("size")).first()[0] or 0
    while not levels or most > 1:
        child = F.struct(*[c for c in nodes.columns if c not in ("family", "pos", "size")])
        spread = [F.max(F.when(F.col("pos") % FANOUT == k, child)).alias(s) for k, s in enumerate(SLOTS)]
        runs = nodes.groupBy("family", "size", F.floor(F.col("pos") / FANOUT).alias("pos")).agg(*spread)
        joint = digest_of([F.col(f"{s}.digest") for s in SLOTS])
        runs = runs.withColumn("digest", F.when(F.col("size") == 1, F.col("slot0.digest")).otherwise(joint))
        levels.append(stored(runs, f"{job}-level"))
        nodes = levels[-1].select("family", "pos", F.ceil(F.col("size") / FANOUT).alias("size"), "digest")
        most = -(-most // FANOUT)
    return levels, nodes.select("family", "pos", "digest")


def with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes that a tree was built on, with ``path``: the digests beside each node on its way up.

    ``tops`` has family, pos (0), path and any others, which every node below
    takes over. A step of the path has the digests before and after the node,
    each joined together. Paths are handed down level by level, so only one row
    for every 16 documents travels with a path.
    """
    above = tops
    for level in reversed(levels):
        digests = [F.col(f"{s}.digest") for s in SLOTS]
        children = F.array(
            *[
                F.struct(
                    (F.col("pos") * FANOUT + k).alias("pos"),
                    F.col(s).alias("node"),
                    F.concat_ws("", *digests[:k]).alias("before"),
                    F.concat_ws("", *digests[k + 1 :]).alias("after"),
                )
                for k, s in enumerate(SLOTS)
            ]
        )
        handed = [c for c in above.columns if c not in ("family", "pos", "path")]
        up = above.select(*[F.col(c).alias(f"__{c}") for c in ("family", "pos", "path")], *handed)
        here = F.col("family").eqNullSafe(F.col("__family")) & (F.col("pos") == F.col("__pos"))
        found = level.join(up, here).select("family", "size", "__path", *handed, F.explode_outer(children).alias("c"))
        step = F.array(F.struct("c.before", "c.after"))
        path = F.when(F.col("size") == 1, F.col("__path")).otherwise(F.concat(step, "__path"))
        above = found.where("c.node IS NOT NULL").select(
            "family", "c.pos", path.alias("path"), *handed, F.col("c.node").alias("node")
        )
        if level is not levels[0]:
            above = above.drop("node")
    return above


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its way up lead to."""
    return F.aggregate(path, leaf, lambda so_far, step: F.sha2(F.concat(step["before"], so_far, step["after"]), 256))


def audit(
    docs: DataFrame,
    received: Mapping[str, str] | None = None,
    fields: Sequence[str] = FIELDS,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Build the manifest of ``docs`` and check a received copy of every document against it.

    ``received`` maps a field to the column that holds the copy's value; the
    other fields are taken to have arrived as they were. One row per input row:
    the id, ``leaf``, ``subroot``, ``root``, ``path`` (see ``with_paths``),
    ``folded_root`` (what the copy's leaf leads to) and ``verified``, whether that
    is the root.

    NULL and empty values give different leaves. NULL ids come first within
    their source, and a NULL source before the others. Rows sharing an id are
    ordered by their leaves, so repeated runs agree. An empty table gives no rows.
    """
    copy = [F.col((received or {}).get(f, f)) for f in fields]
    # Written first: sorting looks at its input twice, and only the digests are worth that.
    leaves = stored(
        docs.select(
            F.col(source_col).alias("family"),
            F.col(id_col).alias("id"),
            leaf_digest([F.col(f) for f in fields]).alias("digest"),
            leaf_digest(copy).alias("copy"),
        ),
        "leaf-digests",
    )
    levels, subroots = tree(numbered(leaves, ["id", "digest", "copy"], "leaves"), "source-tree")
    sources = subroots.select(F.lit(0).alias("family"), F.col("family").alias("source"), "digest")
    top_levels, root = tree(numbered(sources, ["source"], "subroots"), "root-tree")
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    of_source = with_paths(top_levels, root.select("family", "pos", F.col("digest").alias("root"), nothing.alias("path")))
    tops = of_source.select(
        F.col("node.source").alias("family"), F.lit(0).alias("pos"), "path", F.col("node.digest").alias("subroot"), "root"
    )
    found = with_paths(levels, stored(tops, "source-paths"))
    return found.select(
        F.col("node.id").alias(id_col),
        F.col("node.digest").alias("leaf"),
        "subroot",
        "root",
        "path",
        folded(F.col("node.copy"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def proof_digest(path: Column) -> Column:
    """Digest of all digests of a path, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def proofs(docs: DataFrame, received: Mapping[str, str] | None = None) -> DataFrame:
    """``audit`` with each path cut down to its digest."""
    return audit(docs, received).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root", "verified"
    )
