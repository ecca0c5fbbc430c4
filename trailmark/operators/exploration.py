"""Map GPS fixes to tiles, classify first visits and revisits, and detect implausibly rapid exploration."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from trailmark.functions.clock import MINUTE_MS
from trailmark.functions.columns import floor_div, fill_null
from trailmark.functions.geo import (
    GAME_ZOOM,
    Point,
    tile_to_anchor,
    tile_id,
    point_to_tile,
)
from trailmark.operators.movement import BY_PHONE
from trailmark.operators.phone_rules import (
    RAPID_EXPLORATION_SCORE,
    PhoneRules,
    with_location_verdicts,
)

USER_TILE_KEY = ["user_id", "tile_x", "tile_y"]

# Possible outcomes of a fix.
FIRST_VISIT = "first_visit"
REVISIT = "tile_revisited"
REJECTION = "location_rejected"

_TILES_PER_PARTITION = 500_000


def with_tiles(points: DataFrame, zoom: int = GAME_ZOOM) -> DataFrame:
    """Add ``tile_x`` and ``tile_y`` for each row's position."""
    return points.withColumns(point_to_tile(Point.of(), zoom))


def with_tile_anchors(tiles: DataFrame, zoom: int = GAME_ZOOM) -> DataFrame:
    """Add ``lat`` and ``lng`` of the anchor point stored for each tile."""
    return tiles.withColumns(tile_to_anchor("tile_x", "tile_y", zoom)._asdict())


def compute_tile_anchors(fixes: DataFrame) -> DataFrame:
    """Aggregate fixes by tile, returning each tile's id, fix count and anchor point."""
    tile_counts = (
        with_tiles(fixes).groupBy("tile_x", "tile_y").agg(F.count("*").alias("fixes"))
    )
    return with_tile_anchors(
        tile_counts.select("tile_x", "tile_y", tile_id().alias("tile_id"), "fixes")
    )


def select_stored_tile_keys(tiles: DataFrame) -> DataFrame:
    """Return the keys of stored tiles at ``GAME_ZOOM``. Tiles at other zoom levels do not count as explored."""
    return tiles.filter(F.col("tile_z") == GAME_ZOOM).select(USER_TILE_KEY)


def find_first_visits(tiled_fixes: DataFrame, stored_tiles: DataFrame) -> DataFrame:
    """Return the earliest fix per user and tile, across all devices, excluding the user's stored tiles."""
    order_columns = ["timestamp", "fix_id"]
    other_columns = [
        name
        for name in tiled_fixes.columns
        if name not in USER_TILE_KEY + order_columns
    ]
    earliest_fixes = tiled_fixes.groupBy(USER_TILE_KEY).agg(
        F.min(F.struct(*order_columns, *other_columns)).alias("fix")
    )
    return earliest_fixes.join(stored_tiles, USER_TILE_KEY, "left_anti").select(
        *USER_TILE_KEY, "fix.*"
    )


def classify_tile_visits(tiled_fixes: DataFrame, stored_tiles: DataFrame) -> DataFrame:
    """Add a ``visit`` label to every fix. Joins on ``fix_id`` to avoid skew from frequently visited tiles."""
    first_visits = find_first_visits(
        tiled_fixes.select(*USER_TILE_KEY, "timestamp", "fix_id"), stored_tiles
    )
    labels = first_visits.select("fix_id", F.lit(FIRST_VISIT).alias("visit"))
    return tiled_fixes.join(labels, "fix_id", "left").withColumn(
        "visit", fill_null("visit", REVISIT)
    )


def flag_rapid_exploration(
    visits: DataFrame, rules: PhoneRules = PhoneRules()
) -> DataFrame:
    """Add ``exploration_suspicious`` to first visits, true when the device exceeds the tiles-per-minute limit."""
    limit = rules.max_tiles_per_minute

    def with_suspicious_flag(df: DataFrame, window: WindowSpec) -> DataFrame:
        elapsed_ms = F.col("timestamp") - F.lag("timestamp", limit).over(window)
        return df.withColumn(
            "exploration_suspicious", fill_null(elapsed_ms < MINUTE_MS, False)
        )

    return BY_PHONE.look_back(visits, limit, with_suspicious_flag)


def rapid_exploration(visits: DataFrame, rules: PhoneRules = PhoneRules()) -> DataFrame:
    """Return the first visits that ``flag_rapid_exploration`` flags, with the last minute's tiles as evidence.

    Each device's visits are grouped into sorted, overlapping blocks of two clock minutes, and each
    ``recent_tiles`` list is a slice of one block. Output grows quadratically with burst size, so large
    blocks are salted (the ``lane`` column) to bound the output per salt value.
    """
    limit = rules.max_tiles_per_minute
    minute = floor_div("timestamp", MINUTE_MS)
    entry = F.struct(
        "timestamp",
        "fix_id",
        tile_id().alias("tile"),
        F.struct(*visits.columns).alias("visit"),
    )
    num_partitions = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_blocks = (
        visits.select(
            *BY_PHONE.keys,
            F.explode(F.array(minute, minute + 1)).alias("minute"),
            entry.alias("entry"),
        )
        .groupBy(*BY_PHONE.keys, "minute")
        .agg(
            F.count("*").cast("int").alias("n"),
            F.sort_array(F.collect_list("entry")).alias("block"),
        )
        .filter(F.col("n") > limit)
        .withColumn(
            "lanes",
            F.least("n", F.ceil(F.pow("n", 2) / _TILES_PER_PARTITION)).cast("int"),
        )
        .selectExpr(
            *BY_PHONE.keys,
            "minute",
            "n",
            "lanes",
            "block.timestamp",
            "block.tile",
            "block.visit",
        )
        .withColumn("lane", F.expr("explode(sequence(0, lanes - 1))"))
        .repartition(num_partitions, *BY_PHONE.keys, "minute", "lane")
    )
    timestamps = F.col("timestamp")

    def exceeds_rate_limit(index: Column) -> Column:
        return (floor_div(timestamps[index], MINUTE_MS) == F.col("minute")) & (
            timestamps[index] - F.get(timestamps, index - limit) < MINUTE_MS
        )

    def build_report(index: Column) -> Column:
        expired_count = F.size(
            F.filter(timestamps, lambda ts: ts <= timestamps[index] - MINUTE_MS)
        )
        recent_tiles = F.slice(F.slice("tile", 1, index + 1), expired_count + 1, "n")
        return F.struct(
            F.col("visit")[index].alias("visit"), recent_tiles.alias("recent_tiles")
        )

    reports = salted_blocks.select(
        F.inline(
            F.transform(
                F.filter(F.expr("sequence(lane, n - 1, lanes)"), exceeds_rate_limit),
                build_report,
            )
        )
    )
    evidence_columns = {
        "tiles_per_minute": F.size("recent_tiles"),
        "risk_score": F.lit(RAPID_EXPLORATION_SCORE),
    }
    return reports.select("visit.*", "recent_tiles").withColumns(evidence_columns)


def validate_fixes(
    admitted_fixes: DataFrame, rules: PhoneRules = PhoneRules()
) -> DataFrame:
    """Add location check results, tile coordinates and ``rejected`` to fixes. Rejected fixes stay in the history."""
    scored_fixes = with_tiles(with_location_verdicts(admitted_fixes, rules))
    return scored_fixes.withColumn("rejected", F.col("risk_score") > rules.reject_above)


def discoveries(validated_fixes: DataFrame, stored_tiles: DataFrame) -> DataFrame:
    """Return the fixes that discover a tile: the first visits among those that were not rejected."""
    columns = (
        *USER_TILE_KEY,
        "timestamp",
        "fix_id",
        "device_id",
        "risk_score AS fraud_score",
        "history_count",
    )
    return find_first_visits(
        validated_fixes.filter("NOT rejected").selectExpr(*columns), stored_tiles
    )


def with_fix_outcomes(
    validated_fixes: DataFrame,
    is_discovery: Column,
    discovered_tiles: DataFrame,
    rules: PhoneRules = PhoneRules(),
) -> DataFrame:
    """Add ``outcome`` to each validated fix, plus ``recent_tiles`` for discoveries that exceed the rate limit.

    ``is_discovery`` is true for the fixes in ``discovered_tiles``. Only those are shuffled for the evidence join.
    """
    first_visits = discovered_tiles.select(
        *USER_TILE_KEY, "device_id", "timestamp", "fix_id"
    )
    evidence = (
        rapid_exploration(first_visits, rules)
        .select("fix_id", "recent_tiles")
        .hint("merge")
    )
    outcome = (
        F.when(F.col("rejected"), REJECTION)
        .when(is_discovery, FIRST_VISIT)
        .otherwise(REVISIT)
    )
    discovery_fixes = validated_fixes.filter(is_discovery).join(
        evidence, "fix_id", "left"
    )
    return discovery_fixes.unionByName(
        validated_fixes.filter(~is_discovery), allowMissingColumns=True
    ).withColumn("outcome", outcome)
