"""Train a cheat classifier on moderator review labels and use it to score every player."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.functions.columns import hash_to_unit_interval
from trailmark.models import logistic
from trailmark.operators.events import is_event_type, location_events, meta
from trailmark.operators.movement import select_pings
from trailmark.operators.phone_rules import (
    AUTOMATION,
    LOCATION_SPOOFING,
    RAPID_EXPLORATION,
)
from trailmark.operators.server_rules import ALERT_TYPES, score_pings
from trailmark.schemas import ACTION_EVENT, SUSPICIOUS_EVENT
from trailmark.sources.scratch import materialize

log = logging.getLogger(__name__)

TEST_FRACTION = 0.25

_REPORT_TYPES = (LOCATION_SPOOFING, RAPID_EXPLORATION, AUTOMATION)
_MAX_STEP_SECONDS = 600
_MICRO_MOVEMENT_KM = 0.002


@dataclass(frozen=True)
class CheaterScores:
    """Each player's ``cheat_probability`` and the model's ROC AUC on the test split."""

    players: DataFrame
    test_auc: float | None


def build_player_features(players: DataFrame, events: DataFrame) -> DataFrame:
    """Return each player's label and ``features``: alert and report rates, plus movement and usage statistics."""
    is_active_step = F.col("time_diff_seconds").between(0.001, _MAX_STEP_SECONDS)
    log_gap = F.when(is_active_step, F.log1p("time_diff_seconds"))
    log_speed = F.when(is_active_step, F.log1p("speed_kmh"))
    movement_aggs = {
        **{
            f"{name}_rate": F.sqrt(F.count(name) / F.count("*")) for name in ALERT_TYPES
        },
        "pings": F.log1p(F.count("*")),
        "gap": F.avg(log_gap),
        "gap_spread": F.stddev_pop(log_gap),
        "speed": F.avg(log_speed),
        "speed_spread": F.stddev_pop(log_speed),
        "creep_rate": F.sqrt(
            F.avg(
                F.when(is_active_step, F.col("distance_km") < _MICRO_MOVEMENT_KM).cast(
                    "int"
                )
            )
        ),
    }
    report_conditions = {
        name: is_event_type(SUSPICIOUS_EVENT) & (meta("suspicious_type") == name)
        for name in _REPORT_TYPES
    }
    usage_aggs = {
        **{
            f"{name}_rate": F.sqrt(F.count_if(condition) / F.count("*"))
            for name, condition in report_conditions.items()
        },
        "action_rate": F.count_if(is_event_type(ACTION_EVENT)) / F.count("*"),
        "events": F.log1p(F.count("*")),
    }

    def aggregate_by_user(df: DataFrame, aggs: dict) -> DataFrame:
        return df.groupBy("user_id").agg(
            *[expr.alias(name) for name, expr in aggs.items()]
        )

    movement_stats = aggregate_by_user(
        score_pings(select_pings(location_events(events))), movement_aggs
    )
    joined = players.join(movement_stats, "user_id", "left").join(
        aggregate_by_user(events, usage_aggs), "user_id", "left"
    )
    features = logistic.feature_array(
        {name: F.col(name) for name in (*movement_aggs, *usage_aggs)}
    )
    return joined.select("user_id", "review_label", features)


def score_players(features: DataFrame, model_path: str) -> DataFrame:
    """Add ``cheat_probability`` to the output of ``build_player_features`` using a saved model."""
    return features.withColumn(
        "cheat_probability",
        logistic.predict_probability(LogisticRegressionModel.load(model_path)),
    )


def train_and_score(
    players: DataFrame, events: DataFrame, model_path: str
) -> CheaterScores:
    """Fit on three quarters of the labelled players, save the model to a new path, and score all players.

    The train/test split is based on a hash of the user ID, so assignments stay stable as the data grows.
    """
    split = (
        F.when(F.isnull("review_label"), "unlabelled")
        .when(hash_to_unit_interval("user_id") < TEST_FRACTION, "test")
        .otherwise("train")
    )
    features = materialize(
        build_player_features(players, events).withColumn("split", split)
    )
    is_cheater = F.col("review_label") == 1
    model = logistic.fit(features.filter("split = 'train'"), is_cheater)
    if model is None:
        log.warning(
            "the training split lacks cheaters or fair players, so no model was fitted"
        )
        scored = features.withColumn(
            "cheat_probability", logistic.predict_probability(None)
        )
    else:
        model.save(model_path)
        scored = score_players(features, model_path)
    test_auc = logistic.area_under_roc(
        scored.filter("split = 'test'"), "cheat_probability", is_cheater
    )
    log.info("area under the ROC curve on the test players: %s", test_auc)
    return CheaterScores(
        scored.select("user_id", "review_label", "split", "cheat_probability"), test_auc
    )
