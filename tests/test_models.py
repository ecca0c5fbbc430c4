"""Tests for model quality on held-out labels, data leakage and reproducibility."""

from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import column, event, fix, make_df
from tests.compare import assert_same_rows, connect_duckdb
from trailmark.functions.columns import hash_to_unit_interval
from trailmark.models import anomalies, cheaters, returning, segments
from trailmark.operators.movement import select_located_fixes
from trailmark.plans import players as plans
from trailmark.schemas import GAME_EVENTS, GPS_FIXES, PLAYERS
from trailmark.sources.inputs import read_input, read_inputs

CUTOFF = datetime(2024, 3, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


def compute_roc_auc(scores, labels) -> float:
    """Return the ROC AUC: the fraction of positive-negative pairs where the positive scores higher (ties count half)."""
    scores = np.asarray(scores)
    labels = np.asarray(labels, bool)
    return float(np.mean(np.sign(scores[labels, None] - scores[None, ~labels]) + 1) / 2)


def test_classifier_detects_cheaters_without_test_label_leakage(
    spark, large_dir, tmp_path
):
    players, events = read_inputs(spark, large_dir, "players", "game_events")
    result = cheaters.train_and_score(players, events, str(tmp_path / "model"))
    scores = result.players.toPandas()
    held_out = scores[scores["split"] == "test"]
    assert (
        len(scores) == players.count()
        and scores["cheat_probability"].between(0, 1).all()
    )
    assert len(held_out) / scores["review_label"].count() == pytest.approx(
        0.25, abs=0.05
    )
    assert result.test_auc == pytest.approx(
        compute_roc_auc(held_out["cheat_probability"], held_out["review_label"])
    )
    assert result.test_auc > 0.8

    flipped_label = F.when(
        hash_to_unit_interval("user_id") < cheaters.TEST_FRACTION,
        1 - F.col("review_label"),
    ).otherwise(F.col("review_label"))
    retrained = cheaters.train_and_score(
        players.withColumn("review_label", flipped_label),
        events,
        str(tmp_path / "again"),
    )
    assert_same_rows(
        retrained.players.drop("review_label"), result.players.drop("review_label")
    )


def test_single_class_labels_yield_neutral_probability(spark, tmp_path):
    players = make_df(
        spark, PLAYERS, [{"user_id": "ann", "review_label": 0}, {"user_id": "idle"}]
    )
    result = cheaters.train_and_score(
        players, make_df(spark, GAME_EVENTS, [event(1)]), str(tmp_path / "model")
    )
    assert (
        column(result.players, "cheat_probability") == [0.5, 0.5]
        and result.test_auc is None
    )


def test_return_prediction_uses_only_events_before_cutoff(spark, large_dir):
    events = read_input(spark, large_dir, "game_events")
    predictions = returning.predict_returns(events, CUTOFF)
    expected = connect_duckdb(large_dir).sql(
        """SELECT user_id, count(DISTINCT received_at::DATE) FILTER (received_at < '2024-03-01') AS days,
            bool_or(received_at >= '2024-03-01' AND received_at < '2024-03-04')
        FROM game_events WHERE user_id <> 'anonymous' GROUP BY 1 HAVING days > 0"""
    )
    assert_same_rows(predictions.drop("return_probability"), expected.fetchall())
    predictions_pdf = predictions.toPandas()
    assert (
        compute_roc_auc(
            predictions_pdf["return_probability"], predictions_pdf["returned"]
        )
        > 0.8
    )

    pre_cutoff_predictions = returning.predict_returns(
        events.where(F.col("received_at") < CUTOFF), CUTOFF
    )
    assert_same_rows(
        pre_cutoff_predictions.drop("returned"), predictions.drop("returned")
    )


def test_segments_are_compact_and_deterministic(spark, large_dir):
    events = read_input(spark, large_dir, "game_events")
    segmented = segments.segment_players(events)
    users = segmented.orderBy("explorations", "user_id").toPandas()
    features = np.log1p(users[list(segments.COUNT_COLUMNS)].to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_sq_distances(labels: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                ((features - features[labels == cluster].mean(axis=0)) ** 2).sum(axis=1)
                for cluster in range(5)
            ],
            axis=1,
        )

    indices = np.arange(len(users))
    assigned = users["segment"].to_numpy()
    baseline = indices * 5 // len(users)
    assert set(assigned) == set(range(5))
    assert np.mean(compute_sq_distances(assigned).argmin(axis=1) == assigned) > 0.98
    assert (
        compute_sq_distances(assigned)[indices, assigned].sum()
        < compute_sq_distances(baseline)[indices, baseline].sum()
    )
    assert_same_rows(segments.segment_players(events.repartition(5)), segmented)


@pytest.mark.parametrize("profiles", [0, 2, 5, 6])
def test_segment_count_is_capped_by_distinct_profiles(spark, profiles):
    rows = [
        event(0, user_id=f"{size}{suffix}")
        for size in range(profiles)
        for suffix in "ab"
        for _ in range(size + 1)
    ]
    segmented = segments.segment_players(make_df(spark, GAME_EVENTS, rows))
    assert set(column(segmented, "segment")) == set(range(min(profiles, 5)))
    assert segmented.select("explorations", "segment").distinct().count() == profiles


def test_cheaters_have_higher_session_anomaly_scores(spark, large_dir):
    sessions = plans.session_anomaly_scores(spark, large_dir)
    user_scores = sessions.groupBy("user_id").agg(F.avg("anomaly_score").alias("score"))
    labelled = (
        user_scores.join(read_input(spark, large_dir, "players"), "user_id")
        .dropna(subset="review_label")
        .toPandas()
    )
    assert compute_roc_auc(labelled["score"], labelled["review_label"]) > 0.75

    ranked = sessions.toPandas()
    from_clause = "FROM gps_fixes WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND session_id IS NOT NULL"
    assert len(ranked) == len(
        connect_duckdb(large_dir).sql(
            f"SELECT DISTINCT user_id, device_id, session_id {from_clause}"
        )
    )
    assert (
        ranked["rank"] == ranked["anomaly_score"].rank(method="min", ascending=False)
    ).all()


def test_session_without_timing_jitter_ranks_most_anomalous(spark):
    rng = np.random.default_rng(0)
    rows = [
        fix(
            100 * session_idx + step,
            30_000 * step + int(rng.integers(9000)) * bool(session_idx),
            10 + step * 3e-4,
            session_id=f"s{session_idx}",
        )
        for session_idx in range(30)
        for step in range(12)
    ]
    edge_cases = [
        rows[0],
        fix(9001, 0, None),
        fix(9002, 0, session_id=None),
        fix(9003, 0, session_id="one fix"),
    ]
    scored = anomalies.score_session_anomalies(
        select_located_fixes(make_df(spark, GPS_FIXES, rows + edge_cases), "session_id")
    )
    assert_same_rows(
        scored.where("rank = 1").select("session_id", "most_unusual"),
        [("s0", "timing_jitter")],
    )
    assert scored.where("anomaly_score IS NOT NULL").count() == 31

    same_time_rows = [
        fix(5000 + step, 0, 10.0 + step % 2, session_id="frozen clock")
        for step in range(50)
    ]
    teleport_rows = [
        fix(6000 + step, 1000 * step, 10.0 * step, session_id="five jumps")
        for step in range(5)
    ]
    fixes = select_located_fixes(
        make_df(spark, GPS_FIXES, rows + same_time_rows + teleport_rows), "session_id"
    )
    assert column(
        anomalies.score_session_anomalies(fixes).where("rank <= 2"), "session_id"
    ) == [
        "five jumps",
        "frozen clock",
    ]


@pytest.mark.parametrize(
    "plan", [plans.cheater_classifier, plans.return_prediction, plans.player_segments]
)
def test_models_score_every_user_on_dirty_data(cramped, rough_dir, plan):
    rows = plan(cramped, rough_dir).collect()
    assert (
        rows
        and len({row["user_id"] for row in rows}) == len(rows)
        and all(row[-1] is not None for row in rows)
    )
