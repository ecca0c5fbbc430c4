"""Reports that help moderators assess suspects and tune the fraud rules."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.clock import MINUTE_MS
from trailmark.functions.columns import all_not_null, floor_div
from trailmark.functions.geo import MAX_ZOOM, TILE_COLUMNS, Point, point_to_tile
from trailmark.operators.alerts import HIGH_SEVERITY
from trailmark.operators.joins import skew_join
from trailmark.operators.ranking import rank_top_rows
from trailmark.operators.server_rules import ALERT_TYPES, ServerRules
from trailmark.operators.timeline import (
    OWN_SLICE_COLUMN,
    SLICE_COLUMN,
    explode_time_slices,
)
from trailmark.schemas import ANONYMOUS_USER

SPEED_LIMITS_KMH = (30, 50, 80, 120, 200, 500)


def build_user_risk_profiles(scored_pings: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row per flagged user, combining ``score_pings`` output with the phones' fraud reports."""
    max_score = F.greatest(*ALERT_TYPES)
    server_stats = (
        scored_pings.filter(max_score.isNotNull())
        .groupBy("user_id")
        .agg(
            *[F.count(alert_type).alias(alert_type) for alert_type in ALERT_TYPES],
            F.count("*").alias("flagged_pings"),
            F.max("timestamp").alias("last_alert_ms"),
            F.max(max_score).alias("server_score"),
        )
    )
    phone_stats = (
        reports.filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("phone_reports"),
            F.max("risk_score").alias("phone_score"),
        )
    )
    top_alert_type = F.coalesce(
        *[
            F.when(F.col(name) == F.greatest(*ALERT_TYPES), name)
            for name in sorted(ALERT_TYPES)
        ]
    )
    return server_stats.join(phone_stats, "user_id", "full").select(
        "user_id",
        F.zeroifnull(reduce(operator.add, map(F.col, ALERT_TYPES))).alias(
            "server_alerts"
        ),
        F.zeroifnull("flagged_pings").alias("flagged_pings"),
        top_alert_type.alias("top_alert_type"),
        "last_alert_ms",
        F.zeroifnull("phone_reports").alias("phone_reports"),
        F.greatest("server_score", "phone_score").alias("max_risk_score"),
    )


def alert_incidents(
    alerts: DataFrame, inactivity_gap_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Sessionize each user's alerts into incidents that end after ``inactivity_gap_ms`` without an alert.

    Alerts in the same time bucket of that width always share an incident, so they are pre-aggregated.
    The per-user window then sorts one row per bucket, regardless of the number of alerts.
    """
    buckets = alerts.groupBy("user_id", floor_div("timestamp", inactivity_gap_ms)).agg(
        F.min("timestamp").alias("start_ms"),
        F.max("timestamp").alias("end_ms"),
        F.count("*").alias("alerts"),
        F.max("risk_score").alias("max_risk_score"),
        *[F.bool_or(F.col("alert_type") == name).alias(name) for name in ALERT_TYPES],
    )
    user_window = Window.partitionBy("user_id").orderBy("start_ms")
    is_new_incident = (
        F.col("start_ms") - F.lag("end_ms").over(user_window) >= inactivity_gap_ms
    )
    observed_types = [F.when(F.bool_or(name), name) for name in sorted(ALERT_TYPES)]
    return (
        buckets.withColumn("after_quiet", is_new_incident)
        .withColumn("incident", F.count_if("after_quiet").over(user_window) + 1)
        .groupBy("user_id", "incident")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("alerts").alias("alerts"),
            F.max("max_risk_score").alias("max_risk_score"),
            F.concat_ws(",", *observed_types).alias("alert_types"),
        )
    )


def phone_server_agreement(
    reports: DataFrame, alerts: DataFrame, tolerance_ms: int = MINUTE_MS
) -> DataFrame:
    """For each phone report, count the user's server alerts within ``tolerance_ms`` and find the nearest.

    To avoid a range join, reports and alerts are unioned and aggregated to one row per user and
    millisecond. Running totals are then computed over time slices that overlap by the tolerance, so a
    slice's row count is bounded by its duration. Ties are broken by earlier timestamp, then alert type.
    """
    reports = reports.filter(all_not_null("user_id", "timestamp"))
    user_timestamps = (
        alerts.select("user_id", "timestamp", "alert_type")
        .unionByName(reports.select("user_id", "timestamp"), allowMissingColumns=True)
        .groupBy("user_id", "timestamp")
        .agg(
            F.count("alert_type").alias("alerts"),
            F.min("alert_type").alias("alert_type"),
            F.bool_or(F.isnull("alert_type")).alias("reported"),
        )
    )
    slice_window = Window.partitionBy("user_id", SLICE_COLUMN)
    asc_window = slice_window.orderBy("timestamp")
    desc_window = slice_window.orderBy(F.desc("timestamp"))
    count_through_end = F.sum("alerts").over(
        asc_window.rangeBetween(Window.unboundedPreceding, tolerance_ms)
    )
    count_before_start = F.sum("alerts").over(
        asc_window.rangeBetween(Window.unboundedPreceding, -tolerance_ms - 1)
    )
    alert = F.when(F.col("alerts") > 0, F.struct("timestamp", "alert_type"))
    matches = (
        explode_time_slices(user_timestamps, "timestamp", tolerance_ms)
        .withColumns(
            {
                "near_alerts": count_through_end - F.zeroifnull(count_before_start),
                "earlier": F.last(alert, ignorenulls=True).over(asc_window),
                "later": F.last(alert, ignorenulls=True).over(desc_window),
            }
        )
        .filter(F.col("reported") & F.col(OWN_SLICE_COLUMN))
    )
    later_is_nearer = F.expr(
        "earlier IS NULL OR later.timestamp - timestamp < timestamp - earlier.timestamp"
    )
    nearest = F.when(
        F.col("near_alerts") > 0,
        F.when(later_is_nearer, F.col("later")).otherwise(F.col("earlier")),
    )
    matches = matches.select(
        "user_id",
        "timestamp",
        "near_alerts",
        nearest["alert_type"].alias("nearest_alert_type"),
        (nearest["timestamp"] - F.col("timestamp")).alias("offset_ms"),
    )
    return skew_join(reports, matches, ["user_id", "timestamp"]).select(
        "event_id",
        "user_id",
        "suspicious_type",
        "near_alerts",
        "nearest_alert_type",
        "offset_ms",
    )


def sweep_speed_limits(
    steps: DataFrame,
    players: DataFrame,
    limits_kmh: Sequence[int] = SPEED_LIMITS_KMH,
    rules: ServerRules = ServerRules(),
) -> DataFrame:
    """Evaluate each candidate speed limit on ``compute_movement_steps`` output against moderator labels."""
    limits = sorted(set(limits_kmh))
    speeding = steps.filter(
        (F.col("time_diff_seconds") > rules.min_speed_seconds)
        & (F.col("speed_kmh") > limits[0])
    )
    user_counts = speeding.groupBy("user_id").agg(
        F.array(*[F.count_if(F.col("speed_kmh") > limit) for limit in limits]).alias(
            "pings"
        )
    )
    is_cheater = F.col("review_label") == 1
    is_fair = F.col("review_label") == 0
    limit_metrics = []
    for index, limit in enumerate(limits):
        ping_count = F.col("pings")[index]
        limit_metrics.append(
            F.struct(
                F.lit(limit).alias("limit_kmh"),
                F.zeroifnull(F.sum(ping_count)).alias("flagged_pings"),
                F.count_if(ping_count > 0).alias("flagged_users"),
                F.count_if((ping_count > 0) & is_cheater).alias("flagged_cheaters"),
                F.count_if((ping_count > 0) & is_fair).alias("flagged_fair"),
                F.count_if(is_cheater).alias("cheaters"),
            )
        )
    labelled = user_counts.join(
        players.select("user_id", "review_label"), "user_id", "full"
    )
    ratios = {
        "hit_rate": F.expr(
            "try_divide(flagged_cheaters, flagged_cheaters + flagged_fair)"
        ),
        "recall": F.try_divide("flagged_cheaters", "cheaters"),
    }
    totals = labelled.agg(F.array(*limit_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )
    return totals.withColumns(ratios).drop("cheaters")


def tile_claim_audit(locations: DataFrame) -> DataFrame:
    """Return events whose claimed tile does not contain their coordinates, with the offset in tiles."""
    claims = locations.filter(
        all_not_null("latitude", "longitude", *TILE_COLUMNS)
        & F.col("tile_z").between(0, MAX_ZOOM)
    )
    actual_tile = point_to_tile(Point.of(), F.col("tile_z"))
    compared = claims.select(
        "event_id",
        "user_id",
        *TILE_COLUMNS,
        actual_tile["tile_x"].alias("actual_x"),
        actual_tile["tile_y"].alias("actual_y"),
    )
    tile_offset = F.expr(
        "greatest(abs(bigint(tile_x) - actual_x), abs(bigint(tile_y) - actual_y))"
    )
    return compared.withColumn("tiles_off", tile_offset).filter("tiles_off > 0")


def fair_leaderboard(
    scored_pings: DataFrame, saved_tiles: DataFrame, limit: int = 100
) -> DataFrame:
    """Rank signed-in users by tile count, excluding tiles gained only through pings with a high-severity alert."""
    is_fair = F.greatest(*ALERT_TYPES, F.lit(0.0)) < HIGH_SEVERITY
    reported = scored_pings.filter(all_not_null(*TILE_COLUMNS)).select(
        "user_id", *TILE_COLUMNS, is_fair.alias("fair")
    )
    saved = saved_tiles.select("user_id", *TILE_COLUMNS, F.lit(True).alias("fair"))
    tiles = (
        reported.unionByName(saved)
        .filter(F.col("user_id") != ANONYMOUS_USER)
        .groupBy("user_id", *TILE_COLUMNS)
        .agg(F.bool_or("fair").alias("fair"))
    )
    user_counts = tiles.groupBy("user_id").agg(
        F.count_if("fair").alias("fair_tiles"),
        F.count_if(~F.col("fair")).alias("voided_tiles"),
    )
    return rank_top_rows(
        user_counts.filter("fair_tiles > 0"),
        limit,
        F.desc("fair_tiles"),
        F.asc("user_id"),
    )
