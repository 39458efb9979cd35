"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host (and with it all subdomains) and a path prefix. Each URL is
expanded into the host-suffix and path-prefix expressions that some rule could
have; these meet the rules in an equi-join on the first four bytes of their
SHA-256, the full digest confirms the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.text import ascii_lower

RULE_COLUMNS = ("host", "path", "action")


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws("\n", host, path), 256))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Judge every page's URL: id, host, path, the winning rule and the verdict.

    ``rules`` has columns host, path and action (allow or block). The longest
    fitting rule wins; of two equally long ones the one with the longer host,
    then a block over an allow. Rules with a NULL or empty host or a NULL path are
    ignored. A URL that is NULL or has no ``://`` has an empty host and path, fits
    no rule and, like every URL without a rule, gets ``default``. Repeated pages
    are each judged; other columns of ``pages`` are not read.

    The shapes that rules take (labels in the host, length of the path) are
    gathered on the driver: there are as many as distinct pairs of two small
    numbers, however many rules there are. Each distinct URL is expanded once,
    so a very frequent URL adds one row to the join with the rules.
    """
    rules = rules.select(*RULE_COLUMNS).where("host <> '' AND path IS NOT NULL")
    shapes = (
        rules.select(F.size(F.split("host", "\\.")).alias("labels"), F.length("path").alias("chars"))
        .distinct()
        .collect()
    )
    urls = pages.select(id_col, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    if not shapes:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    shape = F.array(*[F.struct(F.lit(s.labels).alias("labels"), F.lit(s.chars).alias("chars")) for s in shapes])
    known = rules.select(
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_chars"),
        "action",
        _digest(F.col("host"), F.col("path")).alias("digest"),
    ).withColumn("short", F.substring("digest", 1, 4))
    expressions = (
        urls.select("host", "path")
        .where("host <> ''")
        .distinct()
        .withColumn("labels", F.size(F.split("host", "\\.")))
        .withColumn("s", F.explode(shape))
        .where("s.labels <= labels AND s.chars <= length(path)")
        .select(
            "host",
            "path",
            _digest(F.expr("substring_index(host, '.', -s.labels)"), F.expr("left(path, s.chars)")).alias("full"),
        )
        .withColumn("short", F.substring("full", 1, 4))
    )
    best = (
        expressions.join(known, "short")
        .where(F.col("full") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), "host_chars", F.col("action") == "block", "rule", "action")).alias("b"))
        # The join key is an expression of its own, so that both sides of the
        # join are shuffled and adaptive execution can split a frequent URL.
        .select(F.concat_ws("\n", "host", "path").alias("url_key"), "b.rule", "b.action")
    )
    return (
        urls.withColumn("url_key", F.concat_ws("\n", "host", "path"))
        .join(best, "url_key", "left")
        .select(id_col, "host", "path", "rule", F.coalesce("action", F.lit(default)).alias("verdict"))
    )
