"""A ledger of quality rules: each rule is evaluated once per document and leaves a failure bit.

Policies are versioned sets of rules. Applying one, or asking what each of its rules is worth, needs only bitwise
operations on the stored bits, never the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomtext.llm.common import read

WHITE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Rule name and failing condition on the measurements; a rule's place is its bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words + 10",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "capitals": "2 * n_capitals > n_letters",
}
#: The same rules for text in any script: where no spaces part the words, two letters count as one.
ANY_SCRIPT: dict[str, str] = {
    "few_words": "n_words + n_unspaced div 2 < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words + n_unspaced div 2 + 10",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars - n_unspaced > 20 * n_words",
    "capitals": "2 * n_capitals > n_letters",
}
UNSPACED = "Han Hiragana Katakana Thai Lao Khmer Myanmar Tibetan".split()
POLICIES: dict[str, tuple[str, ...]] = {
    "length_and_repeats": ("few_words", "repeated_windows"),
    "all_rules": tuple(RULES),
}


def _length(col: Column) -> Column:
    return F.length(col).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements that the rules read.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the words inside five-word windows that occur
    twice or more in the text; ``n_dup_lines`` the lines with a word that equal an earlier line. A null text counts as
    an empty one, and every measurement of an empty text is 0.
    """
    have = docs.columns
    fresh = lambda name: f"{name}__quality"
    t, words, lines, hashes, order, repeats = map(fresh, ("text", "words", "lines", "hashes", "order", "repeats"))
    df = docs.withColumn(t, F.coalesce(F.col(text), F.lit("")))
    df = df.withColumn(words, F.filter(F.split(t, WHITE), lambda w: w != ""))
    df = df.withColumn(lines, F.filter(F.split(t, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")))
    n = F.size(words)
    df = df.withColumn(hashes, F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.greatest(n - WINDOW, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(WINDOW)]))).otherwise(
            F.array().cast("array<bigint>")))
    # Only texts with a repeated window go on: their windows, sorted by hash, stand beside their repeats.
    df = df.withColumn(order, F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(
        F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    df = df.withColumn(repeats, F.sort_array(F.transform(
        F.filter(F.sequence(F.lit(0), F.size(order) - 1), lambda j: (
            F.coalesce(F.get(F.col(order), j)["h"] == F.get(F.col(order), j - 1)["h"], F.lit(False))
            | F.coalesce(F.get(F.col(order), j)["h"] == F.get(F.col(order), j + 1)["h"], F.lit(False)))),
        lambda j: F.get(F.col(order), j)["i"])))
    covered = F.aggregate(
        F.transform(repeats, lambda p, k: F.when(k == 0, WINDOW).otherwise(
            F.least(F.lit(WINDOW), p - F.get(F.col(repeats), k - 1)))),
        F.lit(0).cast("long"), lambda a, x: a + x)
    measured = {
        "n_words": n.cast("long"),
        "word_chars": _length(F.array_join(words, "")),
        "n_symbols": _length(F.col(t)) - _length(F.translate(t, SYMBOLS, "")),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "n_letters": _length(F.regexp_replace(t, "\\P{L}+", "")),
        "n_capitals": _length(F.regexp_replace(t, "\\P{Lu}+", "")),
        "n_unspaced": _length(F.regexp_replace(t, f"[^{''.join(f'\\p{{Is{x}}}' for x in UNSPACED)}]+", "")),
    }
    return df.select(*[F.col(c) for c in have if c not in measured], *[v.alias(k) for k, v in measured.items()])


def ledger(docs: DataFrame, rules: dict[str, str] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with measurements and ``failed_bits``: bit k is set where rule k fails.

    Columns of ``docs`` named like a measurement are replaced. At most 63 rules.
    """
    # Always 0. A row number can't be moved, so later filters read the bits instead of working them out again per word.
    bits = F.when(F.monotonically_increasing_id() < 0, F.lit(1)).otherwise(F.lit(0)).cast("long")
    for k, condition in enumerate((rules or RULES).values()):
        bits = bits + F.when(F.expr(condition), F.lit(1 << k).cast("long")).otherwise(F.lit(0).cast("long"))
    return measure(docs, text).withColumn("failed_bits", bits)


def policy_mask(names: tuple[str, ...], rules: dict[str, str] | None = None) -> int:
    """The bits of the named rules."""
    order = list(rules or RULES)
    return sum(1 << order.index(name) for name in names)


def passes(mask: int) -> Column:
    """Whether a ledger row fails none of the masked rules."""
    return F.col("failed_bits").bitwiseAND(F.lit(mask).cast("long")) == 0


def ablation(rows: DataFrame, policy: tuple[str, ...], rules: dict[str, str] | None = None) -> DataFrame:
    """Per rule of a policy: the rows that it fails, and those that only it rejects (kept again without it).

    Rows are first counted by their failure bits, so the result needs one small aggregation for any number of rules.
    """
    mask = policy_mask(policy, rules)
    counts = rows.groupBy(F.col("failed_bits").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).count()
    tests = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(policy_mask((name,), rules)).cast("long").alias("bit"))
                      for name in policy])
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return counts.select("bits", "count", F.explode(tests).alias("test")).groupBy("test.rule").agg(
        total(F.col("bits").bitwiseAND(F.col("test.bit")) != 0).alias("failed"),
        total(F.col("bits") == F.col("test.bit")).alias("rejected_alone"))


def keep_good(docs: DataFrame, policy: str = "all_rules") -> DataFrame:
    """The rows of ``docs`` that pass a policy, with the columns of ``docs``. Texts may be in any script."""
    held = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row__quality")
    rows = ledger(docs.select(held, F.col("text")), ANY_SCRIPT)
    return rows.where(passes(policy_mask(POLICIES[policy]))).select("row__quality.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of all documents with the verdicts of both policies."""
    rows = ledger(read(spark, root, "documents").select("doc_id", "text"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(policy_mask(POLICIES["length_and_repeats"]))).alias("base_failed"),
        passes(policy_mask(POLICIES["all_rules"])).alias("kept"),
        "n_lines", "n_letters", "n_capitals", "failed_bits")
