"""Player analytics plans: retention, feature transitions, release health and ML scores."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from trailmark.models import anomalies, cheaters, returning, segments
from trailmark.operators import engagement, identity, sketches
from trailmark.plans.common import read_actions, read_events, read_fixes
from trailmark.sources.inputs import read_input
from trailmark.sources.scratch import create_scratch_dir


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first-seen date."""
    return engagement.retention_cohorts(read_events(spark, data_dir))


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive actions within a session."""
    return engagement.action_transitions(read_actions(spark, data_dir))


def lifecycle_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each release's sessions with each lifecycle event, such as a launch or crash."""
    return engagement.lifecycle_by_version(read_events(spark, data_dir))


def player_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the launch, exploration, reward and purchase funnel with a one-day conversion window."""
    return engagement.compute_funnel(
        read_events(spark, data_dir), engagement.purchase_funnel_steps()
    )


def attribute_signed_out_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each signed-out event to the account that used the same device."""
    return identity.attribute_signed_out_play(read_events(spark, data_dir))


def movement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of GPS accuracy and travel speed per platform."""
    return sketches.movement_quantiles(
        read_fixes(spark, data_dir, "platform", "accuracy")
    )


def cheater_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on moderator labels and predict each player's probability of cheating."""
    players_df = read_input(spark, data_dir, "players")
    model_path = f"{create_scratch_dir(spark, 'cheaters')}/model"
    return cheaters.train_and_score(
        players_df, read_events(spark, data_dir), model_path
    ).players


def return_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 3, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Predict each user's probability of returning within three days of ``cutoff``."""
    return returning.predict_returns(read_events(spark, data_dir), cutoff)


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into five engagement segments."""
    return segments.segment_players(read_events(spark, data_dir))


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sessions by an anomaly score based on movement and timing."""
    return anomalies.score_session_anomalies(read_fixes(spark, data_dir, "session_id"))
