"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Two base rules are fixed. The others are tuned per stratum on a quarter of the labels, then loosened or
tightened together by a slack that is certified on the remaining labels: an exact binomial test must show
that its false rejection rate is within the allowed risk. Slacks are nested, so testing them in sequence
needs no multiple-testing correction; a Bonferroni correction is applied across strata.

Only built-in Spark functions are used, so no Python runs on the executors.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.columns import lane, alias_columns
from trailmark.llm.frames import (
    WORD_PATTERN,
    null_safe_key,
    text_or_empty,
    with_struct_fields,
    join_lookup_table,
)
from trailmark.operators.joins import lookup_join, skew_join
from trailmark.sources.scratch import materialize, staged

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"

# Each rule caps the ratio of two counts: (numerator column, denominator column, initial limit for tuning).
RULES = {
    "symbols_per_word": ("n_symbols", "n_words", 0.1),
    "duplicate_line_share": ("n_dup_lines", "n_lines", 0.3),
    "repeated_word_share": ("n_repeat_words", "n_words", 0.2),
    "chars_per_word": ("word_chars", "n_words", 10.0),
    "words_per_char": ("n_words", "word_chars", 1 / 3),
}
# Cutoffs lie on a log-scale grid with eight levels per doubling, up to six doublings from the tuned limits.
_LEVELS_PER_DOUBLING = 8
_MAX_SLACK = 48


@dataclass(frozen=True)
class RiskGuarantee:
    """With probability ``1 - error`` over the labelled holdout, no stratum's false rejection rate exceeds ``risk``.

    The rate covers good documents that pass the base rules, and assumes the labelled ones are an i.i.d. sample of them.
    """

    risk: float = 0.05
    error: float = 0.05


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it inside higher-order functions."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting by hash makes duplicate trigrams adjacent."""
    positions = F.sequence(F.lit(0), F.size(words) - 3)
    trigrams = F.transform(
        positions,
        lambda pos: F.struct(
            F.xxhash64(words[pos], words[pos + 1], words[pos + 2]).alias("hash"),
            pos.alias("at"),
        ),
    )

    def find_duplicate_positions(sorted_trigrams: Column) -> Column:
        same_as_previous = F.filter(
            sorted_trigrams,
            lambda trigram, i: trigram["hash"] == F.get(sorted_trigrams, i - 1)["hash"],
        )
        same_as_next = F.filter(
            sorted_trigrams,
            lambda trigram, i: trigram["hash"] == F.get(sorted_trigrams, i + 1)["hash"],
        )
        return F.array_union(same_as_previous["at"], same_as_next["at"])

    covered_positions = F.transform(
        _let(F.sort_array(trigrams), find_duplicate_positions),
        lambda pos: F.array(pos, pos + 1, pos + 2),
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(F.flatten(covered_positions)))
    ).otherwise(0)


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the counts used by the rules, and ``base_failed``, which flags texts that are too short or too repetitive.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words``. Null or empty text gets zero
    counts and fails. Rows are processed independently, in O(n log n) of the text length, without a shuffle.
    """
    text = text_or_empty()

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts_df = with_struct_fields(
        docs,
        _let(
            all_words,
            lambda words: _let(
                non_blank_lines, lambda lines: build_counts(words, lines)
            ),
        ),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return counts_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _min_passing_level(rule: str) -> Column:
    """Return the lowest cutoff level at which the document passes ``rule``. Level 0 is the initial limit."""
    numerator, denominator, limit = RULES[rule]
    level = F.ceil(
        F.log2(F.try_divide(numerator, denominator) / limit) * _LEVELS_PER_DOUBLING
    )
    return F.greatest(level, F.lit(-_MAX_SLACK))


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most ``successes`` successes, summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc["term"]
            + F.log((trials - k + 1) / k)
            + math.log(probability / (1 - probability))
        )
        log_total = F.greatest(log_term, acc["total"]) + F.log1p(
            F.exp(-F.abs(log_term - acc["total"]))
        )
        return F.when(k == 0, acc).otherwise(
            F.struct(log_term.alias("term"), log_total.alias("total"))
        )

    log_prob_zero = trials * math.log1p(-probability)
    initial = F.struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    return F.aggregate(
        F.sequence(F.lit(0), successes),
        initial,
        add_term,
        lambda acc: F.exp(acc["total"]),
    )


def _tune_threshold_levels(tuning_df: DataFrame) -> DataFrame:
    """Return the level that 99% of good documents pass, for each stratum ``key`` and rule."""
    p99_levels = F.struct(
        *[F.ceil(F.percentile(rule, 0.99)).alias(rule) for rule in RULES]
    )
    return tuning_df.filter("label = 1").groupBy("key").agg(p99_levels.alias("tuned"))


def _tuned_level(rule: str) -> Column:
    """Return the tuned level, floored at 0: tuning only loosens a limit, and unseen strata keep the initial one."""
    return F.greatest(F.col("tuned")[rule], F.lit(0))


def _count_rejections(holdout_df: DataFrame) -> DataFrame:
    """Count the good and low-quality documents that would be rejected, for each stratum ``key`` and ``slack``."""
    required_slack = F.greatest(
        *[F.col(rule) - _tuned_level(rule) for rule in RULES], F.lit(-_MAX_SLACK)
    )
    counts_df = holdout_df.groupBy(
        "key",
        "tuned",
        F.least(required_slack, F.lit(_MAX_SLACK + 1)).alias("needed"),
        "label",
    ).count()
    slacks_df = counts_df.withColumn(
        "slack", F.explode(F.sequence(F.lit(-_MAX_SLACK), F.lit(_MAX_SLACK)))
    )
    is_good = F.col("label") == 1
    is_rejected = F.col("needed") > F.col("slack")
    conditions = {
        "n_good": is_good,
        "good_rejected": is_good & is_rejected,
        "poor_rejected": ~is_good & is_rejected,
    }
    totals = {
        name: F.sum(F.when(condition, F.col("count")).otherwise(0))
        for name, condition in conditions.items()
    }
    return slacks_df.groupBy("key", "tuned", "slack").agg(*alias_columns(totals))


def certify_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> DataFrame:
    """Return one row per certified stratum, with its ``key``, ``cutoffs``, levels (``rungs``) and test statistics.

    ``labels`` has one ``label`` per ``doc_id``, where 1 means good. The certified slack with the fewest
    holdout misclassifications is selected, with ties going to the one closest to the tuned limits.
    Null is treated as its own stratum. Duplicate rows count as one observation.
    """
    passing_df = signals.filter("NOT base_failed")
    levels_df = passing_df.select(
        "doc_id",
        null_safe_key(stratum).alias("key"),
        *[_min_passing_level(rule).alias(rule) for rule in RULES]
    )
    with staged(
        skew_join(levels_df, labels.select("doc_id", "label"), ["doc_id"]).distinct()
    ) as labelled_df:
        in_tuning_split = lane(4, "doc_id") == 0
        tuned_df = materialize(
            _tune_threshold_levels(labelled_df.filter(in_tuning_split))
        )
        holdout_df = lookup_join(
            labelled_df.filter(~in_tuning_split), tuned_df, ["key"], "left"
        )
        n_strata = holdout_df.filter("label = 1").select("key").distinct().count()

        is_below_risk = F.col("good_rejected") < guarantee.risk * F.col("n_good")
        p_value = F.when(
            is_below_risk,
            binomial_cdf(F.col("good_rejected"), F.col("n_good"), guarantee.risk),
        )
        tested_df = _count_rejections(holdout_df).withColumn("p_value", p_value)
        certified_df = tested_df.filter(F.col("p_value") * n_strata <= guarantee.error)

        rank_window = Window.partitionBy("key").orderBy(
            F.expr("good_rejected - poor_rejected"), F.abs("slack"), "slack"
        )
        best_df = (
            certified_df.withColumn("place", F.row_number().over(rank_window))
            .filter("place = 1")
            .drop("place")
        )
        levels = {rule: F.col("slack") + _tuned_level(rule) for rule in RULES}
        cutoffs = {
            rule: RULES[rule][2] * F.pow(2.0, level / _LEVELS_PER_DOUBLING)
            for rule, level in levels.items()
        }
        return materialize(
            best_df.withColumns(
                {
                    "rungs": F.struct(*alias_columns(levels)),
                    "cutoffs": F.struct(*alias_columns(cutoffs)),
                }
            )
        )


def apply_cutoffs(
    signals: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add ``broken_rules`` (comma-separated names) and ``kept``, which is true if all rules pass, including base rules.

    Only the base rules apply to strata with too few labels to certify cutoffs. A document
    exactly at a cutoff passes.
    """
    joined_df = join_lookup_table(
        signals,
        null_safe_key(stratum),
        cutoffs.select("key", F.col("rungs").alias("broken_rules")),
    )
    failed_rules = F.concat_ws(
        ",",
        *[
            F.when(_min_passing_level(rule) > F.col("broken_rules")[rule], rule)
            for rule in RULES
        ]
    )
    return joined_df.withColumns(
        {
            "broken_rules": failed_rules,
            "kept": ~F.col("base_failed") & (failed_rules == ""),
        }
    )
