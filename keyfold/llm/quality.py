"""Quality rules as a bitmask ledger, in SQL expressions alone.

Every rule is evaluated once for each document. The ledger keeps the
measurements and one bit for each rule that failed. A policy is a named set of
rules; applying one, or asking what a rule alone removes, reads only the bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that mark abuse.
OFFENSIVE = ("idiot", "stupid", "pathetic", "worthless", "disgusting", "loser", "clown", "trash")
#: Words of abuse, and beginnings of such words in the other languages, as labelled toxic documents have them and others don't.
ABUSE = (*OFFENSIVE, "scum", "moron")
ABUSE_STEMS = ("réeux", "achlich", "bomente")

#: Rule name: condition that a failing document meets. The position is the bit; add new rules at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "short_mean_word": "word_chars < 2 * n_words",
    "long_mean_word": "word_chars > 15 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "offensive": "n_offensive >= 3",
    # long texts hold such a word by chance, so it takes one in 200 words too
    "abusive": "n_abusive >= 2 and 200 * n_abusive >= n_words",
}
BASE = ("too_few_words", "repeated_passages")
V1 = (*BASE, "many_symbols", "short_mean_word", "long_mean_word", "repeated_lines")
#: Versions are added, never changed.
POLICIES = {
    "base": BASE,
    "v1": V1,
    "v1-civil": (*V1, "offensive"),
    "v2": (*V1, "abusive"),
}
DEFAULT = "v2"

#: ASCII white space.
SPACES = "\t\n\x0b\x0c\r "
REPEATS = """
    case when size(array_distinct(windows)) = size(windows) then 0L else
    transform(array(sort_array(transform(windows, (x, i) -> struct(x as x, i as i)))), s ->
        transform(array(sort_array(transform(
            filter(s, (e, k) -> (k > 0 and s[greatest(k - 1, 0)].x = e.x)
                             or (k < size(s) - 1 and s[least(k + 1, size(s) - 1)].x = e.x)), e -> e.i))), p ->
            aggregate(transform(p, (at, k) -> if(k = 0, 5, least(5, at - p[greatest(k - 1, 0)]))), 0L, (a, b) -> a + b)
        )[0])[0] end"""


def measure(docs: DataFrame) -> DataFrame:
    """What the rules look at: ``doc_id`` and counts over the whole ``text``.

    Words are runs of characters outside ASCII white space. ``n_repeat_words``
    counts words inside five-word windows that occur more than once,
    ``n_dup_lines`` lines with a word that equal an earlier line. Null text has
    no words. Each input row gives one row.
    """
    text = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    split = text.selectExpr(
        "doc_id", "text",
        f"filter(split(text, '[{SPACES}]+'), x -> x <> '') as words",
        f"transform(filter(split(text, '\\n'), x -> btrim(x, '{SPACES}') <> ''), x -> xxhash64(x)) as lines")
    hashed = split.selectExpr("*", "transform(words, x -> xxhash64(x)) as h")
    windows = hashed.selectExpr(
        "*", "transform(slice(h, 1, greatest(size(h) - 4, 0)), (x, i) -> "
             "xxhash64(x, h[i + 1], h[i + 2], h[i + 3], h[i + 4])) as windows")
    return windows.selectExpr(
        "doc_id", "cast(size(words) as long) as n_words",
        "cast(char_length(array_join(words, '')) as long) as word_chars",
        "cast(regexp_count(text, '[#*$%&|<>]') as long) as n_symbols",
        "cast(size(lines) as long) as n_lines",
        "cast(size(lines) - size(array_distinct(lines)) as long) as n_dup_lines",
        f"{REPEATS} as n_repeat_words",
        f"cast(regexp_count(text, '(?i)\\\\b(?:{'|'.join(OFFENSIVE)})\\\\b') as long) as n_offensive",
        f"cast(regexp_count(text, '(?iU)\\\\b(?:(?:{'|'.join(ABUSE)})\\\\b|{'|'.join(ABUSE_STEMS)})') as long) as n_abusive")


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of each document, and ``failed``: a bit for each rule it fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    # the row number makes the column one that Spark never computes twice: a filter on
    # it would otherwise be pushed down with all measurements written out in it
    return measure(docs).withColumn("failed", F.when(F.monotonically_increasing_id() >= 0, failed))


def mask(policy: str) -> int:
    """The policy's rules as bits."""
    return sum(1 << k for k, name in enumerate(RULES) if name in POLICIES[policy])


def passes(policy: str = DEFAULT, failed: str = "failed") -> Column:
    """Whether a document fails none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str = DEFAULT) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and fail it alone."""
    own = ledger.select(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("failed")).groupBy("failed").agg(
        F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
                                for k, name in enumerate(RULES) if name in POLICIES[policy]]))
    return own.select("failed", "n", rules.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.expr("if(failed & r.bit <> 0, n, 0L)")), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.expr("if(failed = r.bit, n, 0L)")), F.lit(0)).alias("failing_alone"))


def quality_verdicts(docs: DataFrame, policy: str = DEFAULT) -> DataFrame:
    """The ledger with ``base_failed`` (a basic rule) and ``kept`` under the policy."""
    return ledger(docs).withColumn("base_failed", ~passes("base")).withColumn(
        "kept", passes("base") & passes(policy))


def drop_rejected(docs: DataFrame, policy: str = DEFAULT) -> DataFrame:
    """The rows of ``docs`` that the policy keeps, with all their columns."""
    judged = measure_beside(docs)
    return judged.filter(passes("base", "__failed") & passes(policy, "__failed")).select(
        *[F.col(f"__row.`{c}`").alias(c) for c in docs.columns])


def measure_beside(docs: DataFrame) -> DataFrame:
    """Each row as the struct ``__row``, with its rule bits in ``__failed``."""
    packed = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    return ledger(packed).select(F.col("doc_id").alias("__row"), F.col("failed").alias("__failed"))
