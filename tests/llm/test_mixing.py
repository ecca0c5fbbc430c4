import random
from collections import Counter

import numpy as np
import pytest

from tests.builders import column, make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    BLANK_TEXTS,
    documents,
    with_conflicting_columns,
)
from trailmark.llm.mixing import (
    allocate_capped_budget,
    plan_curriculum,
    assign_schedules_round_robin,
    build_training_order,
    with_word_count,
)
from trailmark.operators import joins
from trailmark.schemas import LONG, STRING, build_struct

SIZED_DOCUMENT_SCHEMA = build_struct(doc_id=LONG, source=STRING, size=LONG)


def test_excess_budget_is_redistributed_within_caps():
    assert allocate_capped_budget(
        100, np.array([5.0, 2, 1, 0]), np.array([10.0, 40, 99, 99])
    ).tolist() == [10, 40, 50, 0]
    assert allocate_capped_budget(
        100, np.array([1.0, 1]), np.array([10.0, 0])
    ).tolist() == [10, 0]


def test_schedules_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [{"source": source} for source in ("b", None, "B", "a10", "a2", "b", "é")],
    )
    assert list(assign_schedules_round_robin(docs, "xyz").items()) == list(
        zip(["B", "a10", "a2", "b", "é", None], "xyzxyz")
    )


def test_word_count_covers_full_text(spark):
    docs = documents(spark, [*BLANK_TEXTS, "a\u00a0b\vc", "x " * 300_000])
    sized_df = with_word_count(with_conflicting_columns(docs, ["size"]))
    assert column(sized_df, "size", "doc_id") == [0, 0, 0, 2, 300_000]


def test_source_mix_follows_schedule_weights_throughout_training(spark):
    rng = random.Random(0)
    docs = make_df(
        spark,
        SIZED_DOCUMENT_SCHEMA,
        [(doc_id, rng.choice("aab"), rng.randint(1, 20)) for doc_id in range(6000)],
    )
    ordered_rows = build_training_order(
        plan_curriculum(docs, {"a": (2, 2, 0), "b": (0, 0, 2)})
    ).collect()
    cumulative_sizes = np.cumsum([row.taken for row in ordered_rows])
    assert (
        max(
            abs(row.position - cumulative_size)
            for row, cumulative_size in zip(ordered_rows, cumulative_sizes)
        )
        <= 30
    )
    for quarter, expected_fraction in enumerate([0, 0, 0.25, 0.75]):
        quarter_rows = [
            row
            for row in ordered_rows
            if int(4 * row.position / cumulative_sizes[-1]) == quarter
        ]
        assert 4 * sum(
            row.taken for row in quarter_rows if row.source == "b"
        ) / cumulative_sizes[-1] == pytest.approx(expected_fraction, abs=0.005)


def test_targets_are_met_with_edge_case_rows_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(doc_id, "hot", rng.randint(1, 50)) for doc_id in range(400)] + [
        (500, "small", 7)
    ] * 2
    rows += [
        (None, None, 900),
        (501, None, 10**6),
        (502, None, None),
        (503, "hollow", 0),
        (504, "unplanned", 5),
    ]
    schedules = {
        "hot": (1, 1),
        "small": (0, 9),
        None: (4, 0),
        "hollow": (1, 1),
        "absent": (1, 1),
    }
    docs = with_conflicting_columns(
        make_df(spark, SIZED_DOCUMENT_SCHEMA, rows),
        ["doc", "key", "lane", "start", "target", "name"],
    )
    planned_rows = plan_curriculum(docs, schedules).collect()

    sampled_sizes = Counter()
    for row in planned_rows:
        sampled_sizes[row.source, row.target] += row.taken
        assert row.taken <= 3 * (row.size or 0) and row.doc == row.lane == "mine"
    hot_size = sum(size for _, source, size in rows if source == "hot")
    remaining_budget = 1_000_900 - 2 * hot_size - 28
    expected_targets = {
        "hot": 3 * hot_size,
        "small": 42,
        None: remaining_budget,
        "hollow": 0,
    }
    assert dict(sampled_sizes) == {
        source_target: source_target[1] for source_target in expected_targets.items()
    } | {("unplanned", None): 0}

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    replanned_df = plan_curriculum(
        make_df(other_session, SIZED_DOCUMENT_SCHEMA, rows[::-1]), schedules
    ).select("doc_id", "draws")
    assert_same_rows(replanned_df, [(row.doc_id, row.draws) for row in planned_rows])


def test_duplicate_rows_are_spread_evenly_across_training_regardless_of_partitioning(
    spark, cramped, monkeypatch
):
    rows = [(doc_id, "a", 10) for doc_id in range(2000)] + [(None, "a", 10)] * 1000
    ordered_rows = build_training_order(
        plan_curriculum(
            make_df(spark, SIZED_DOCUMENT_SCHEMA, rows).repartition(7), {"a": (1, 1)}
        )
    ).collect()
    assert [row.position for row in ordered_rows] == pytest.approx(
        list(range(5, 30_000, 10))
    )
    for start in range(0, 3000, 500):
        assert sum(
            row.doc_id is None for row in ordered_rows[start : start + 500]
        ) / 500 == pytest.approx(1 / 3, abs=0.07)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    replanned_df = plan_curriculum(
        make_df(cramped, SIZED_DOCUMENT_SCHEMA, rows[::-1]).repartition(2),
        {"a": (1, 1)},
    )
    assert build_training_order(replanned_df).collect() == ordered_rows


def test_empty_input_produces_empty_order_and_invalid_schedules_raise(spark):
    empty_df = make_df(spark, SIZED_DOCUMENT_SCHEMA)
    assert build_training_order(
        plan_curriculum(empty_df, assign_schedules_round_robin(empty_df, [(1, 1)]))
    ).isEmpty()
    with pytest.raises(ValueError, match="same number"):
        plan_curriculum(empty_df, {"a": (1, 1), "b": (1, 1, 1)})
