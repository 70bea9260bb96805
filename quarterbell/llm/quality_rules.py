"""Quality rules with a bounded false rejection rate, using only built-in Spark functions.

Each rule computes a ratio from 0 to 1 and rejects texts above a cutoff. Cutoffs are calibrated per
stratum on a labelled holdout. With the configured confidence, simultaneously across all strata, the
combined rules reject at most the configured fraction of the good texts that pass the base rules.

Derivation: set each cutoff to the j-th largest value among a stratum's n good holdout texts, where
the j sum to k. The probability that more than a fraction a of such texts then fail any rule is
at most P(Binomial(n, a) < k), for any distribution (Wald, "An Extension of Wilks' Method for
Setting Tolerance Limits", 1943). k is the largest value for which that exact tail probability stays
within the Bonferroni-corrected significance level. The bound also holds for any looser cutoffs.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbell.llm.batches import sanitize_text
from quarterbell.operators.skew import broadcast_by_row_count
from quarterbell.runtime import checkpoint_without_stats

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# SQL ratio expressions, most informative first: a small holdout can calibrate only the first few.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "1 - try_divide(n_words, word_chars)",
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_DECIMALS = 3
_TERMS_PER_BATCH = 1024


class RiskConfig(NamedTuple):
    """False rejection bound, its confidence level, and the cost of losing a good text, in bad texts."""

    false_rejection: float = 0.05
    confidence: float = 0.95
    cost_of_good_text: float = 100.0


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    rules: Mapping[str, str] = RULES,
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return ``compute_text_metrics`` for every row, plus ``failed_rules`` and a ``kept`` flag.

    ``labels`` (doc_id, label; 1 is good) is the holdout; null labels are ignored. Null is treated as
    its own stratum. Strata with no calibrated cutoff use only the base rules. A value equal to
    its cutoff passes.
    """
    metrics = checkpoint_without_stats(compute_text_metrics(docs, stratum_col))
    by_stratum = calibrate_cutoffs(metrics, labels, rules, risk).groupBy("stratum")
    cutoff_map = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff")))
    cutoffs = checkpoint_without_stats(
        by_stratum.agg(cutoff_map.alias("cutoffs")).toDF("of", "cutoffs")
    )
    same_stratum = F.col("stratum").eqNullSafe(F.col("of"))
    evaluated = metrics.join(
        broadcast_by_row_count(cutoffs, cutoffs.count()), same_stratum, "left"
    )
    failures = [
        F.when(_clamp_and_round(sql) > F.col("cutoffs")[name], name)
        for name, sql in rules.items()
    ]
    evaluated = evaluated.withColumn(
        "failed_rules", F.array_compact(F.array(*failures))
    )
    passes_rules = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return evaluated.withColumn("kept", passes_rules).drop("of", "cutoffs")


def compute_text_metrics(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Compute per-row counts without a shuffle. Empty or null text gets zeros and fails the base rules.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by any trigram that occurs more than once.
    """
    texts = docs.select(
        "doc_id", F.col(stratum_col).alias("stratum"), sanitize_text().alias("text")
    )
    words = F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN))
    tokenized = texts.withColumns({"words": words, "lines": lines})
    tokenized = tokenized.withColumn("windows", _sorted_trigrams(F.col("words")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    counts = (count.cast("long").alias(name) for name, count in counts.items())
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return tokenized.select("doc_id", "stratum", *counts).withColumn(
        "base_failed", base_failed
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, str] = RULES,
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return (stratum, rule, cutoff, n_good, good_rejected, bad_rejected) for the active rules.

    Candidate cutoffs are midpoints between adjacent values. Of those within the risk bound, each rule
    uses the one with the highest net gain on the holdout; rules with no gain are omitted. The holdout
    is pre-aggregated by rounded value, so window partitions hold at most about a thousand rows.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.avg("label") >= 0.5).alias("is_good")).dropna()
    )
    holdout = metrics.filter(~F.col("base_failed")).join(doc_labels, "doc_id")
    rule_values = (
        F.struct(
            F.lit(name).alias("rule"),
            F.lit(index).alias("turn"),
            _clamp_and_round(sql).alias("value"),
        )
        for index, (name, sql) in enumerate(rules.items())
    )
    unpivoted = holdout.select("stratum", "is_good", F.inline(F.array(*rule_values)))
    counts = unpivoted.groupBy("stratum", "rule", "turn", "value").agg(
        F.count_if("is_good").alias("good"), F.count_if(~F.col("is_good")).alias("bad")
    )
    counts = checkpoint_without_stats(counts)

    good_counts = (
        counts.filter("turn = 0")
        .groupBy("stratum")
        .agg(F.sum("good"))
        .toDF("of", "n_good")
    )
    alpha = (1 - risk.confidence) / max(good_counts.count(), 1)
    stratum_budget = allowance(F.col("n_good"), risk.false_rejection, alpha)
    same_stratum = F.col("stratum").eqNullSafe(F.col("of"))
    desc_window = Window.partitionBy("stratum", "rule").orderBy(F.desc("value"))
    candidates = counts.join(
        good_counts.withColumn("allowance", stratum_budget), same_stratum
    ).withColumns(
        {
            "cutoff": (F.col("value") + F.lag("value").over(desc_window)) / 2,
            "good_rejected": F.sum("good").over(desc_window) - F.col("good"),
            "bad_rejected": F.sum("bad").over(desc_window) - F.col("bad"),
        }
    )
    rule_budget = F.ceil((F.col("allowance") - F.col("turn")) / len(rules))
    gain = F.col("bad_rejected") - risk.cost_of_good_text * F.col("good_rejected")
    eligible = candidates.filter((F.col("good_rejected") < rule_budget) & (gain > 0))
    candidate = F.struct(
        gain.alias("gain"), "cutoff", "n_good", "good_rejected", "bad_rejected"
    )
    best = eligible.groupBy("stratum", "rule").agg(F.max(candidate).alias("best"))
    return best.select("stratum", "rule", "best.*").drop("gain")


def allowance(n_trials: Column, p: float, alpha: float) -> Column:
    """Return the largest k for which P(Binomial(``n_trials``, ``p``) < k) is at most ``alpha``.

    The exact CDF is summed by recurrence. Two nested aggregates keep the intermediate arrays short.
    """
    if not (0 < p < 1 and 0 < alpha < 0.5):
        raise ValueError(
            "the risk must lie between 0 and 1, and the confidence between 0.5 and 1"
        )

    def add_term(acc: Column, _: Column) -> Column:
        k = acc["k"]
        tail = acc["tail"] + F.exp(acc["log_term"])
        log_term = acc["log_term"] + F.log((n_trials - k) / (k + 1) * (p / (1 - p)))
        return F.when(
            tail <= alpha, _partial_sum_struct(k + 1, tail, log_term)
        ).otherwise(acc)

    def add_term_batch(acc: Column, _: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS_PER_BATCH)), acc, add_term)

    initial = _partial_sum_struct(
        F.lit(0).cast("long"), F.lit(0.0), n_trials * math.log1p(-p)
    )
    batches_to_mean = F.sequence(F.lit(0), F.ceil(n_trials * p / _TERMS_PER_BATCH))
    return F.aggregate(batches_to_mean, initial, add_term_batch)["k"]


def _partial_sum_struct(k: Column, tail: Column, log_term: Column) -> Column:
    return F.struct(k.alias("k"), tail.alias("tail"), log_term.alias("log_term"))


def _clamp_and_round(ratio_sql: str) -> Column:
    """Clamp the ratio to [0, 1], with null as 0, and round it to limit the holdout's cardinality."""
    return F.round(
        F.least(F.greatest(F.expr(ratio_sql), F.lit(0.0)), F.lit(1.0)), _DECIMALS
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return the word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    columns = [
        F.slice(words, start, n_trigrams).alias(f"word{start}") for start in (1, 2, 3)
    ]
    positions = F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams).alias("place")
    return F.sort_array(F.arrays_zip(*columns, positions))


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def positions_if_equal(left: Column, right: Column) -> Column:
        matches = [left[f"word{i}"] == right[f"word{i}"] for i in (3, 2, 1)]
        positions = [
            trigram["place"] + offset
            for trigram in (left, right)
            for offset in range(3)
        ]
        return F.when(matches[0] & matches[1] & matches[2], F.array(*positions))

    positions = F.zip_with(
        trigrams, F.slice(trigrams, 2, F.size(trigrams)), positions_if_equal
    )
    return F.size(F.array_distinct(F.flatten(F.array_compact(positions))))
