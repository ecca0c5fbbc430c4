"""Fraud detection plans: server-side rules, client-side checks and moderator reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.functions.clock import epoch_ms
from trailmark.functions.geo import TILE_COLUMNS
from trailmark.jobs.fraud_scan import IncrementalFraudScan
from trailmark.operators import (
    alarms,
    alerts,
    collusion,
    investigation,
    movement,
    phone_rules,
    server_rules,
)
from trailmark.operators.cooldown import Cooldown, apply_cooldown
from trailmark.plans.common import (
    RUN_BOUNDARY,
    read_events,
    read_fixes,
    read_locations,
    read_pings,
    read_reports,
)
from trailmark.sources.inputs import read_input
from trailmark.sources.scratch import materialize, create_scratch_dir

_PING = ("event_id", "user_id", "timestamp")
_STEP = ("distance_km", "time_diff_seconds")
_ALERT = ("event_id", "alert_type", "user_id", "timestamp", "risk_score")


def _get_alerts_by_type(
    spark: SparkSession, data_dir: str, alert_type: str, *evidence: str
) -> DataFrame:
    alerts_df = server_rules.detect_rule_alerts(read_pings(spark, data_dir), alert_type)
    return alerts_df.selectExpr(*_PING, *evidence, "risk_score")


def movement_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance, elapsed time and speed between each user's consecutive pings."""
    return movement.compute_movement_steps(read_pings(spark, data_dir)).select(
        *_PING, *_STEP, "speed_kmh"
    )


def recent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last ten pings, oldest first."""
    recent_df = movement.recent_locations(read_pings(spark, data_dir))
    return recent_df.select(
        "user_id",
        "position",
        "event_id",
        "timestamp",
        "latitude",
        "longitude",
        "accuracy",
    )


def impossible_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pings that imply an implausibly high travel speed."""
    return _get_alerts_by_type(
        spark,
        data_dir,
        server_rules.IMPOSSIBLE_SPEED,
        *_STEP,
        "speed_kmh AS calculated_speed_kmh"
    )


def teleportation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pings more than 1 km from, and less than three seconds after, the previous ping."""
    return _get_alerts_by_type(
        spark, data_dir, server_rules.TELEPORTATION, "previous_event_id", *_STEP
    )


def rapid_location_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pings preceded by more than 20 others from the same user within a minute."""
    return _get_alerts_by_type(
        spark, data_dir, server_rules.RAPID_UPDATES, "updates_per_minute"
    )


def poor_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pings whose GPS accuracy radius exceeds the threshold."""
    return _get_alerts_by_type(spark, data_dir, server_rules.POOR_ACCURACY, "accuracy")


def identical_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pings that repeat recent coordinates without the jitter of a real GPS receiver."""
    return _get_alerts_by_type(
        spark,
        data_dir,
        server_rules.IDENTICAL_COORDINATES,
        "latitude",
        "longitude",
        "identical_count",
    )


def robotic_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pings whose preceding intervals have suspiciously low variance."""
    return _get_alerts_by_type(
        spark,
        data_dir,
        server_rules.ROBOTIC_TIMING,
        "average_interval_ms",
        "timing_variance",
    )


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts raised by the six server-side rules over the full history."""
    return server_rules.fraud_alerts(read_pings(spark, data_dir)).select(*_ALERT)


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts not suppressed by the cooldown, with severity, subject and message."""
    alerts_df = materialize(server_rules.fraud_alerts(read_pings(spark, data_dir)))
    return alerts.format_alerts(apply_cooldown(alerts_df)).select(
        *_ALERT, "severity", "subject", "message"
    )


def incremental_fraud_scan(
    spark: SparkSession, data_dir: str, cut: datetime = RUN_BOUNDARY
) -> DataFrame:
    """Scan the history in two runs split at ``cut``, resuming the second from persisted state only."""
    pings_df = read_pings(spark, data_dir)
    scan_dir = create_scratch_dir(spark, "scan")
    is_before_cutoff = F.col("timestamp") < epoch_ms(cut)
    for run_number, run_filter in enumerate(
        (is_before_cutoff, ~is_before_cutoff), start=1
    ):
        IncrementalFraudScan(spark, scan_dir).run(
            pings_df.filter(run_filter), run_number
        )
    alerts_df = IncrementalFraudScan(spark, scan_dir).alerts.read()
    return alerts_df.selectExpr(
        "event_id", "alert_type", "user_id", "risk_score", "int(batch) AS run_number"
    )


def high_risk_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute windows in the history with more than ten high-risk alerts."""
    is_high_risk = Cooldown().is_urgent()
    high_risk_df = (
        fraud_alerts(spark, data_dir)
        .filter(is_high_risk)
        .withColumn("at", F.timestamp_millis("timestamp"))
    )
    return alarms.detect_high_risk_alarms(high_risk_df, "at", is_high_risk)


def location_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four client-side spoofing checks for each GPS fix."""
    verdicts_df = phone_rules.with_location_verdicts(
        read_fixes(spark, data_dir, "accuracy")
    )
    return verdicts_df.selectExpr(
        "fix_id",
        "user_id",
        "array_join(failed_checks, ',') AS failed_checks",
        "risk_score",
        "reason",
        "history_count",
    )


def automation_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate bot detection for each GPS fix over the device's last 20 fixes."""
    verdicts_df = phone_rules.with_automation_verdicts(read_fixes(spark, data_dir))
    return verdicts_df.drop("device_id", "timestamp", "latitude", "longitude")


def rescore_suspicious_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each client report's risk score from its details and compare it with the reported score."""
    return phone_rules.rescore_reports(read_events(spark, data_dir))


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate server alerts and client reports into one row per flagged user."""
    scored_df = server_rules.score_pings(read_pings(spark, data_dir))
    return investigation.build_user_risk_profiles(
        scored_df, read_reports(spark, data_dir)
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's server alerts into incidents so moderators open one case per incident."""
    return investigation.alert_incidents(fraud_alerts(spark, data_dir))


def phone_server_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each client report to the server alerts within one minute of it."""
    return investigation.phone_server_agreement(
        read_reports(spark, data_dir), fraud_alerts(spark, data_dir)
    )


def fraud_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate candidate speed thresholds against moderator labels."""
    return investigation.sweep_speed_limits(
        movement_steps(spark, data_dir), read_input(spark, data_dir, "players")
    )


def tile_claim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose coordinates fall outside the claimed tile."""
    return investigation.tile_claim_audit(read_locations(spark, data_dir))


def fair_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 users by tiles explored, excluding tiles gained only through high-severity pings."""
    scored_df = server_rules.score_pings(read_pings(spark, data_dir, *TILE_COLUMNS))
    return investigation.fair_leaderboard(
        scored_df, read_input(spark, data_dir, "saved_tiles")
    )


def co_travelling_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that explore the same tiles in the same one-minute windows."""
    return collusion.find_co_travelling_accounts(read_locations(spark, data_dir))


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared devices."""
    return collusion.account_rings(read_events(spark, data_dir))
