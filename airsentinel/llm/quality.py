"""Quality rules as a ledger: measure and judge every document once, decide by policy later.

`rule_ledger` evaluates each rule once per document and stores the measurements together
with one integer whose bit r is set when rule r failed. A policy is a set of rules, kept
as a bit mask under a version name; applying one (`apply_policy`) or asking what each of
its rules costs (`rule_ablation`) is bit arithmetic over the stored ledger, without
reading any text again. Everything runs as DataFrame expressions.

Words are runs of characters other than space, tab, newline, vertical tab, form feed and
carriage return. A null text counts as a text without words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airsentinel.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Rules by bit position: (name, what fails it), over the ledger's measurements.
RULES: list[tuple[str, str]] = [
    ("few_words", "n_words < 20"),
    ("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
]

#: Policies by version: the rules in force.
POLICIES: dict[str, list[str]] = {
    "base": ["few_words", "repeated_words"],
    "v1": ["few_words", "repeated_words", "symbols", "repeated_lines", "word_length"],
}


def policy_mask(policy: str) -> int:
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def bind(value: Column, body) -> Column:
    """`body(value)` with `value` computed once, also where `body` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in a run of `window` words found twice or more in the array.

    Windows are compared by a 64-bit hash within one document. Only documents in which
    some hash repeats are sorted to find where.
    """
    def window_hashes(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)),
                           lambda i: F.xxhash64(F.slice(words, i, window)))

    def starts(ordered: Column) -> Column:
        same = lambda i, j: F.get(ordered, i)["h"] == F.get(ordered, j)["h"]
        found = F.filter(ordered, lambda x, i: F.coalesce(same(i, i - 1), F.lit(False))
                         | F.coalesce(same(i, i + 1), F.lit(False)))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda acc, i: F.struct((acc["n"] + i + window - F.greatest(acc["end"], i)).alias("n"),
                                    (i + window).alias("end")),
            lambda acc: acc["n"])

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            covered(bind(ordered, starts)))

    return F.when(F.size(words) <= window, 0).otherwise(bind(bind(words, window_hashes), count))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, measurements and `failed_rules`, the bits of failed rules.

    Repeated rows each get a row; a null id stays null; other columns are not read.
    """
    words = F.filter(F.split("text", SPACE), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = (
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .select("doc_id", "text", words.alias("words"), lines.alias("lines"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words")))
    bits = sum((F.when(F.expr(test), 1 << r).otherwise(0) for r, (_, test) in enumerate(RULES)), F.lit(0))
    return measured.withColumn("failed_rules", bits.cast("int"))


def apply_policy(ledger: DataFrame, policy: str, kept: str = "kept") -> DataFrame:
    """Add whether each document passes every rule of the policy."""
    return ledger.withColumn(kept, F.col("failed_rules").bitwiseAND(policy_mask(policy)) == 0)


def rule_ablation(ledger: DataFrame, policies: list[str] | None = None) -> DataFrame:
    """What each rule costs under each policy, from the ledger alone.

    Per (policy, rule): documents it fails, and documents that only it fails, which would
    be kept without it. Documents are first counted by failure bits, so the rest works on
    at most one row for each combination of rules.
    """
    combos = ledger.groupBy("failed_rules").agg(F.count(F.lit(1)).alias("docs"))
    cases = [F.struct(F.lit(p).alias("policy"), F.lit(name).alias("rule"),
                      F.lit(policy_mask(p)).alias("mask"), F.lit(1 << r).alias("bit"))
             for p in (policies or list(POLICIES)) for r, (name, _) in enumerate(RULES)
             if name in POLICIES[p]]
    failed = F.col("failed_rules").bitwiseAND(F.col("case.mask"))
    return (combos.select("failed_rules", "docs", F.explode(F.array(*cases)).alias("case"))
            .groupBy("case.policy", "case.rule")
            .agg(F.sum(F.when(failed.bitwiseAND(F.col("case.bit")) != 0, F.col("docs")).otherwise(0)).alias("fails"),
                 F.sum(F.when(failed == F.col("case.bit"), F.col("docs")).otherwise(0)).alias("fails_alone")))


def document_quality(spark: SparkSession, tables_dir: str, policy: str = "v1") -> DataFrame:
    """The ledger of every stored document with the verdict of the base rules and a policy."""
    ledger = rule_ledger(read_table(spark, tables_dir, "documents"))
    judged = apply_policy(apply_policy(ledger, "base", "_base"), policy)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~F.col("_base")).alias("base_failed"), "kept", "n_lines", "failed_rules")
