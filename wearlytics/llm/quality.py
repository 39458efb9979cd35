"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger holds the measurements
and one bit per failed rule; a policy is a version name and a mask of the rules
it enforces. Trying another policy, or asking what a rule costs, only reads the
ledger: it needs no second look at the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.text import hashed, paired, settled, words

WINDOW = 8
SYMBOLS = "#*$%&|<>"

# Rule name and the condition under which a document fails it, over the
# measurements of ``measure``. A rule's bit is its place in this list.
RULES = [
    ("few_words", "n_words < 20"),
    ("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
]


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules to enforce."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(r) for r in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_words"))
STANDARD = Policy("standard-1", tuple(name for name, _ in RULES))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements of each document's whole text, one row per input row.

    n_words; word_chars (characters in words); n_symbols; n_lines (lines holding
    a word); n_dup_lines (those equal to an earlier line); n_repeat_words (words
    inside any eight-word window that occurs at least twice in the text). NULL
    or blank text gives zeros; a NULL id is kept; repeated rows are each
    measured. All work stays within a row, so nothing is shuffled.
    """
    df = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("__t"))
    df = df.withColumn("__w", words(F.col("__t")))
    df = df.withColumn(
        "__l", F.filter(F.split("__t", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    )
    df = df.select(
        id_col,
        F.size("__w").cast("long").alias("n_words"),
        F.length(F.array_join("__w", "")).cast("long").alias("word_chars"),
        (F.length("__t") - F.length(F.translate("__t", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("__l").cast("long").alias("n_lines"),
        (F.size("__l") - F.size(F.array_distinct("__l"))).cast("long").alias("n_dup_lines"),
        hashed(F.col("__w")).alias("__h1"),
    )
    for wide, narrow, gap in (("__h2", "__h1", 1), ("__h4", "__h2", 2), ("__h8", "__h4", 4)):
        df = df.withColumn(wide, paired(F.col(narrow), F.col(narrow), gap))
    df = df.withColumn("__p", _repeated_starts(F.col("__h8")))
    return df.withColumn("n_repeat_words", _covered(F.col("__p"))).select(
        id_col, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"
    )


def _repeated_starts(windows: Column) -> Column:
    """Ascending positions of the windows that occur more than once.

    Sorting (hash, position) puts equal windows side by side. Texts without a
    repeat, which are most of them, skip the sort.
    """
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = F.zip_with(
        F.slice(ordered, F.lit(1), F.size(windows) - 1),
        F.slice(ordered, F.lit(2), F.size(windows) - 1),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), F.array_sort(F.array_distinct(F.flatten(pairs)))
    ).otherwise(F.array().cast("array<int>"))


def _covered(starts: Column) -> Column:
    """Words covered by the eight-word windows at the given ascending positions."""
    steps = F.zip_with(
        F.slice(starts, F.lit(1), F.size(starts) - 1),
        F.slice(starts, F.lit(2), F.size(starts) - 1),
        lambda a, b: F.least(b - a, F.lit(WINDOW)),
    )
    total = F.aggregate(steps, F.lit(WINDOW).cast("long"), lambda acc, x: acc + x)
    return F.when(F.size(starts) > 0, total).otherwise(F.lit(0).cast("long"))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements of each document and ``failed_rules``, one bit per failed rule."""
    bits = F.lit(0).cast("long")
    for i, (_, fails) in enumerate(RULES):
        bits = bits + F.when(F.expr(fails), F.lit(1 << i)).otherwise(0)
    return measure(docs, id_col, text_col).withColumn("failed_rules", settled(bits))


def passes(failed: Column, policy: Policy) -> Column:
    """Whether a document with these failure bits is kept under ``policy``."""
    return failed.bitwiseAND(F.lit(policy.mask)) == 0


def passing(docs: DataFrame, policy: Policy, text_col: str = "text") -> DataFrame:
    """The documents kept under ``policy``, with all their columns."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__doc"), F.col(text_col).alias("__body"))
    return ledger(whole, "__doc", "__body").where(passes(F.col("failed_rules"), policy)).select("__doc.*")


def only_rule(failed: Column, policy: Policy) -> Column:
    """The rule of ``policy`` that alone rejects a document with these failure bits, else NULL."""
    bits = failed.bitwiseAND(F.lit(policy.mask))
    return F.coalesce(*[F.when(bits == 1 << i, name) for i, (name, _) in enumerate(RULES)])


def without_repeated_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents in which a line with a word occurs again, each such line kept once, at its first place.

    Blank lines go too. Other documents, NULL texts among them, are not returned.
    """
    lines = F.filter(F.split(text_col, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    found = docs.withColumn("__lines", lines).withColumn("__once", F.array_distinct("__lines"))
    found = found.where(settled(F.size("__once") < F.size("__lines")))
    return found.withColumn(text_col, F.array_join("__once", "\n")).drop("__lines", "__once")


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of ``policy``: documents failing it, and those only it rejects.

    Dropping the rule from the policy would keep ``only_this`` more documents.
    """
    bits = F.col("failed_rules").bitwiseAND(F.lit(policy.mask))
    counts = entries.groupBy(bits.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = [(name, 1 << i) for i, (name, _) in enumerate(RULES) if name in policy.rules]
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(b).alias("bit")) for n, b in rules]))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        counts.withColumn("r", each)
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this"),
        )
    )
