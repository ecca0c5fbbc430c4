import math
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.builders import column, make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import LABEL_SCHEMA, documents, with_conflicting_columns
from trailmark.llm.rules import (
    RiskGuarantee,
    apply_cutoffs,
    binomial_cdf,
    certify_cutoffs,
    with_signals,
)
from trailmark.schemas import BOOLEAN, LONG, STRING, build_struct

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SIGNALS_SCHEMA = build_struct(
    doc_id=LONG, lang=STRING, base_failed=BOOLEAN, **dict.fromkeys(COUNT_COLUMNS, LONG)
)


def exact_cdf(successes: int, trials: int) -> float:
    numerator = sum(
        math.comb(trials, k) * 19 ** (trials - k) for k in range(successes + 1)
    )
    return float(Fraction(numerator, 20**trials))


def make_labelled_signals(spark, cases: list[tuple]):
    """Build signal and label DataFrames for 100-word documents from ``(lang, n_symbols, label)`` tuples."""
    rows = [
        (doc_id, lang, False, 100, 500, n_symbols, 1, 0, 0)
        for doc_id, (lang, n_symbols, _) in enumerate(cases)
    ]
    return make_df(spark, SIGNALS_SCHEMA, rows), make_df(
        spark, LABEL_SCHEMA, [(doc_id, case[2]) for doc_id, case in enumerate(cases)]
    )


def test_signals_match_hand_computed_counts(spark, capsys):
    distinct_words = [f"w{i:02}" for i in range(50)]
    half_repeated = " ".join(distinct_words[:13] + distinct_words[:39])
    cases = {
        None: (0, 0, 0, 0, 0, 0, True),
        " \n\n ": (0, 0, 0, 0, 0, 0, True),
        "a a a": (3, 3, 0, 1, 0, 0, True),
        "a a a a": (4, 4, 0, 1, 0, 4, True),
        "a b c d A b c d a b c": (11, 11, 0, 1, 0, 10, True),
        "#é😀\u00a0<\n \n#é😀\u00a0<\n \n#é😀\u00a0<\r": (3, 15, 6, 3, 1, 0, True),
        " ".join(distinct_words[:49]): (49, 147, 0, 1, 0, 0, True),
        " ".join(distinct_words): (50, 150, 0, 1, 0, 0, False),
        half_repeated: (52, 156, 0, 1, 0, 26, False),
        half_repeated[:-4]: (51, 153, 0, 1, 0, 26, True),
        "ab cd\n" * 50_000: (100_000, 200_000, 0, 50_000, 49_999, 100_000, True),
    }
    signals_df = with_signals(
        with_conflicting_columns(documents(spark, cases), ["n_words", "_fields"])
    )
    expected = [
        (doc_id, *counts, "mine") for doc_id, counts in enumerate(cases.values())
    ]
    assert_same_rows(
        signals_df.select("doc_id", *COUNT_COLUMNS, "base_failed", "_fields"), expected
    )
    signals_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_binomial_cdf_is_accurate_even_when_terms_underflow(spark):
    cases = [(0, 1), (0, 59), (3, 200), (900, 20_000)]
    cdf_df = make_df(spark, build_struct(k=LONG, n=LONG), cases).withColumn(
        "p", binomial_cdf(F.col("k"), F.col("n"), 0.05)
    )
    assert column(cdf_df, "p", "n") == pytest.approx(
        [exact_cdf(*case) for case in cases], rel=1e-9
    )


def test_cutoffs_are_certified_per_stratum_from_its_labels(spark):
    cases = [(lang, 0, 1) for lang in ("prose", None) for _ in range(300)] + [
        ("scarce", 0, 1)
    ] * 40
    cases += [("code", n_symbols, 1) for n_symbols in range(300)]
    cases += [
        (lang, 60, 0) for lang in ("prose", None, "scarce") for _ in range(20)
    ] + [("code", 60, 0)] * 2000
    signals_df, labels_df = make_labelled_signals(spark, cases)
    cutoffs_df = certify_cutoffs(signals_df.union(signals_df), labels_df)
    cutoff_rows = cutoffs_df.collect()
    assert len(cutoff_rows) == 3 and all(row.n_good <= 300 for row in cutoff_rows)
    assert all(
        exact_cdf(row.good_rejected, row.n_good) <= 0.05 / 4 for row in cutoff_rows
    )

    result_df = apply_cutoffs(
        with_conflicting_columns(signals_df, ["key", "row", "kept"]), cutoffs_df
    ).where("n_symbols = 60")
    assert_same_rows(
        result_df.select("lang", "kept", "broken_rules", "key").distinct(),
        [(lang, False, "symbols_per_word", "mine") for lang in ("prose", None)]
        + [(lang, True, "", "mine") for lang in ("scarce", "code")],
    )


def test_more_strata_require_more_labels_per_stratum(spark):
    lenient_guarantee = RiskGuarantee(risk=0.1, error=0.1)
    base_cases = [("own", 0, 1)] * 40
    other_strata_cases = [(f"other{i}", 0, 1) for i in range(30)]
    assert (
        certify_cutoffs(
            *make_labelled_signals(spark, base_cases), guarantee=lenient_guarantee
        ).count()
        == 1
    )
    assert (
        certify_cutoffs(
            *make_labelled_signals(spark, base_cases + other_strata_cases),
            guarantee=lenient_guarantee,
        ).count()
        == 0
    )


def test_cutoffs_handle_empty_input(spark):
    signals_df = with_signals(documents(spark, []))
    assert apply_cutoffs(
        signals_df, certify_cutoffs(signals_df, make_df(spark, LABEL_SCHEMA))
    ).isEmpty()
