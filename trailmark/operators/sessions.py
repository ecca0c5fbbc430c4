"""Session metrics and their daily roll-up.

Sessions are identified by the app's session ID. A session that spans midnight UTC is counted on each day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.functions.clock import DAY_PARTITION_COLUMNS, MINUTE_MS, date_from_parts
from trailmark.functions.columns import fill_null
from trailmark.functions.geo import TILE_COLUMNS
from trailmark.operators.timeline import Timeline

SESSION_KEYS = ["user_id", "session_id", "platform", *DAY_PARTITION_COLUMNS]
DAY_KEYS = ["user_id", "platform", *DAY_PARTITION_COLUMNS]

_BY_SESSION = Timeline(("session",), "moment")
_MIN_TIMESTAMP = -(2**63)


def session_location_metrics(locations: DataFrame) -> DataFrame:
    """Compute duration, tile counts, speed and bounding box per session and day."""
    totals_df = locations.groupBy(SESSION_KEYS).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count("*").alias("tiles_explored"),
        F.count_distinct(*TILE_COLUMNS).alias("unique_tiles"),
        F.avg("movement_speed").alias("avg_movement_speed"),
        F.max("movement_speed").alias("max_movement_speed"),
        F.min("latitude").alias("min_lat"),
        F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lng"),
        F.max("longitude").alias("max_lng"),
    )
    return totals_df.selectExpr(
        "*",
        f"(session_end - session_start) / {MINUTE_MS} AS session_duration_minutes",
        "unique_tiles / tiles_explored AS exploration_efficiency",
    )


def session_action_metrics(actions: DataFrame) -> DataFrame:
    """Compute the action count, distinct type count and comma-separated action sequence per session and day.

    Bot sessions can be very long, so actions are sorted and concatenated in parallel, in chunks of similar size,
    even if their timestamps are all equal or null. Only the per-chunk results are merged in a single task.
    """
    timeline_columns = {
        "session": F.xxhash64(*SESSION_KEYS),
        "moment": fill_null("timestamp", _MIN_TIMESTAMP),
    }
    action_struct = F.when(
        F.isnotnull("action_type"), F.struct("timestamp", "event_id", "action_type")
    )
    chunks_df = (
        _BY_SESSION.with_piece(actions.withColumns(timeline_columns), "stretch")
        .groupBy(*SESSION_KEYS, "stretch")
        .agg(
            F.count("*").alias("actions"),
            F.sort_array(F.collect_list(action_struct))["action_type"].alias("types"),
        )
        .selectExpr(
            *SESSION_KEYS,
            "actions",
            "array_distinct(types) AS kinds",
            "if(size(types) > 0, struct(stretch, array_join(types, ',') AS text), NULL) AS piece",
        )
    )
    return chunks_df.groupBy(SESSION_KEYS).agg(
        F.sum("actions").alias("total_actions"),
        F.size(F.array_distinct(F.flatten(F.collect_list("kinds"))))
        .cast("long")
        .alias("unique_action_types"),
        F.array_join(F.sort_array(F.collect_list("piece"))["text"], ",").alias(
            "action_sequence"
        ),
    )


def session_metrics(locations: DataFrame, actions: DataFrame) -> DataFrame:
    """Return one row per session and day with location events, left-joined to its action metrics.

    A session with a null join key is kept but matches no actions.
    """
    location_metrics_df = session_location_metrics(locations)
    joined_df = location_metrics_df.join(
        session_action_metrics(actions), SESSION_KEYS, "left"
    )
    return joined_df.withColumns(
        {name: F.zeroifnull(name) for name in ("total_actions", "unique_action_types")}
    )


def daily_user_metrics(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions per user, platform and day. A tile visited in two sessions is counted twice."""
    totals_df = sessions.groupBy(DAY_KEYS).agg(
        F.count("session_id").alias("daily_sessions"),
        F.sum("tiles_explored").alias("daily_tiles_explored"),
        F.sum("unique_tiles").alias("daily_unique_tiles"),
        F.sum("session_duration_minutes").alias("daily_play_time_minutes"),
        F.avg("exploration_efficiency").alias("avg_exploration_efficiency"),
        F.max("max_movement_speed").alias("max_daily_speed"),
        F.sum("total_actions").alias("daily_total_actions"),
        F.min("session_start").alias("first_activity"),
        F.max("session_end").alias("last_activity"),
    )
    return totals_df.withColumns(
        {
            "tiles_per_minute": F.expr(
                "daily_tiles_explored / greatest(daily_play_time_minutes, 1)"
            ),
            "date": date_from_parts().cast("string"),
        }
    )
