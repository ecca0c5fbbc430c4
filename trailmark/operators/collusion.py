"""Detect accounts operated by the same person, based on shared devices or shared routes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.clock import MINUTE_MS, period_start
from trailmark.functions.columns import all_not_null, lane
from trailmark.functions.geo import TILE_COLUMNS
from trailmark.operators.components import connected_components
from trailmark.operators.events import is_event_type
from trailmark.operators.joins import skew_join
from trailmark.schemas import ANONYMOUS_USER, SUSPICIOUS_EVENT, UNKNOWN_DEVICE
from trailmark.sources.scratch import materialize

_SLOT_KEY = [*TILE_COLUMNS, "minute_ms"]
_USER_PAIR_KEY = ["user_a", "user_b"]


def account_rings(events: DataFrame) -> DataFrame:
    """Return one row per user linked to another through shared devices, with totals for the user's ring.

    Links are transitive, and a ring's ID is its minimum user ID. Anonymous users and unknown devices create no links.
    """
    device_id = F.col("device_info.device_id")
    device_usage = materialize(
        events.filter(~F.col("user_id").isin("", ANONYMOUS_USER))
        .groupBy(
            "user_id",
            F.when(~device_id.isin("", UNKNOWN_DEVICE), device_id).alias("device_id"),
        )
        .agg(F.count_if(is_event_type(SUSPICIOUS_EVENT)).alias("reports"))
    )
    user_devices = device_usage.filter(F.isnotnull("device_id"))
    # Link each device's users to one representative so the edge count is linear in the number of users.
    devices = user_devices.groupBy("device_id").agg(
        F.min("user_id").alias("owner"), F.count("*").alias("users")
    )
    edges = skew_join(user_devices, devices.filter("users > 1"), ["device_id"]).filter(
        "user_id != owner"
    )
    members = connected_components(
        edges.selectExpr("owner AS a", "user_id AS b")
    ).withColumnRenamed("node", "user_id")

    user_totals = (
        device_usage.selectExpr("user_id", "reports", "0 AS devices")
        .unionByName(
            devices.selectExpr("owner AS user_id", "0 AS reports", "1 AS devices")
        )
        .groupBy("user_id")
        .agg(F.sum("devices").alias("devices"), F.sum("reports").alias("reports"))
    )
    rings = (
        members.join(user_totals, "user_id")
        .groupBy("component")
        .agg(
            F.min("user_id").alias("ring_id"),
            F.count("*").alias("ring_users"),
            F.sum("devices").alias("ring_devices"),
            F.sum("reports").alias("ring_reports"),
        )
    )
    return skew_join(members, rings, ["component"]).drop("component")


def find_co_travelling_accounts(
    locations: DataFrame, min_tiles: int = 3, block_users: int = 500
) -> DataFrame:
    """Find pairs of signed-in users who report the same tile in the same minute, in at least ``min_tiles`` tiles.

    Prefix filtering avoids a quadratic self-join on crowded tiles. With tiles ordered by peak user
    count, a qualifying pair's least crowded common tile cannot be among either user's
    ``min_tiles - 1`` most crowded tiles. Those tiles are therefore excluded from candidate
    generation and checked only for the resulting candidates. The result is exact, and a large
    crowd of users with no other tile in common generates no pairs.
    """
    visits = _find_shared_slot_visits(locations, min_tiles)
    uncrowded_colocations = _find_colocations(visits.filter("NOT crowded"), block_users)
    candidate_pairs = uncrowded_colocations.select(_USER_PAIR_KEY).distinct()

    directed_pairs = candidate_pairs.selectExpr(
        *_USER_PAIR_KEY, "stack(2, user_a, user_b, user_b, user_a) AS (user_id, other)"
    )
    candidate_visits = skew_join(
        directed_pairs,
        visits.filter("crowded").select("user_id", *_SLOT_KEY),
        ["user_id"],
    )
    other_visits = visits.select(F.col("user_id").alias("other"), *_SLOT_KEY)
    crowded_colocations = skew_join(
        candidate_visits, other_visits, ["other", *_SLOT_KEY], "left_semi"
    ).select(*_USER_PAIR_KEY, *_SLOT_KEY)

    pair_tile_stats = (
        uncrowded_colocations.unionByName(crowded_colocations)
        .groupBy(*_USER_PAIR_KEY, *TILE_COLUMNS)
        .agg(
            F.count_distinct("minute_ms").alias("meetings"),
            F.min("minute_ms").alias("minute_ms"),
        )
    )
    pair_stats = pair_tile_stats.groupBy(_USER_PAIR_KEY).agg(
        F.sum("meetings").alias("meetings"),
        F.count("*").alias("tiles"),
        F.min("minute_ms").alias("first_minute_ms"),
    )
    return pair_stats.filter(F.col("tiles") >= min_tiles)


def _find_shared_slot_visits(locations: DataFrame, min_tiles: int) -> DataFrame:
    """Return visits to (tile, minute) slots with multiple users; ``crowded`` flags each user's most crowded tiles."""
    visits = (
        locations.filter(
            all_not_null("timestamp", *TILE_COLUMNS)
            & (F.col("user_id") != ANONYMOUS_USER)
        )
        .select(
            "user_id",
            *TILE_COLUMNS,
            period_start("timestamp", MINUTE_MS).alias("minute_ms"),
        )
        .distinct()
    )
    shared_slots = (
        visits.groupBy(_SLOT_KEY).agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    shared_visits = materialize(skew_join(visits, shared_slots, _SLOT_KEY))

    tile_peaks = shared_visits.groupBy(*TILE_COLUMNS).agg(F.max("crowd").alias("peak"))
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("peak"), *TILE_COLUMNS)
    crowded_tiles = (
        skew_join(
            shared_visits.select("user_id", *TILE_COLUMNS).distinct(),
            tile_peaks,
            TILE_COLUMNS,
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") < min_tiles)
    )
    ranked_visits = skew_join(
        shared_visits, crowded_tiles, ["user_id", *TILE_COLUMNS], "left"
    )
    return materialize(
        ranked_visits.select(
            "user_id", *_SLOT_KEY, F.isnotnull("rank").alias("crowded")
        )
    )


def _find_colocations(visits: DataFrame, block_users: int) -> DataFrame:
    """Self-join visits to pair users in the same slot. Large slots are split into blocks and joined in parallel."""
    slot_sizes = visits.groupBy(_SLOT_KEY).count().filter("count > 1")
    block_counts = slot_sizes.select(
        *_SLOT_KEY, F.ceil(F.col("count") / block_users).cast("int").alias("blocks")
    )
    replicated_visits = skew_join(visits, block_counts, _SLOT_KEY).select(
        "user_id",
        *_SLOT_KEY,
        lane(F.col("blocks"), "user_id").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("any"),
    )
    left = replicated_visits.selectExpr(
        "user_id AS user_a", *_SLOT_KEY, "own AS block_a", "any AS block_b"
    )
    right = replicated_visits.selectExpr(
        "user_id AS user_b", *_SLOT_KEY, "any AS block_a", "own AS block_b"
    )
    return (
        left.join(right, [*_SLOT_KEY, "block_a", "block_b"])
        .filter("user_a < user_b")
        .select(*_USER_PAIR_KEY, *_SLOT_KEY)
    )
