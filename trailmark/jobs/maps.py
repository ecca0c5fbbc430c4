"""Jobs that update player maps from GPS fixes and from server-side tile snapshots."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.functions.clock import MINUTE_MS, SECOND_MS
from trailmark.functions.geo import GAME_ZOOM
from trailmark.jobs.resets import Cutoffs, with_cleared_flag, reset_users
from trailmark.operators.admission import admit_fixes
from trailmark.operators.coverage import (
    COVERAGE_KEY_SCHEMA,
    EXPLORED_TILE_SCHEMA,
    ORIGIN_SAVED,
    center_pyramid,
    find_changed_tiles,
    discovered_tiles,
    build_discovery_pyramid,
    merge_tiles,
    snapshot_tiles,
)
from trailmark.operators.envelopes import EVENT_KEY, build_exploration_events
from trailmark.operators.exploration import (
    discoveries,
    with_fix_outcomes,
    flag_rapid_exploration,
    select_stored_tile_keys,
    validate_fixes,
)
from trailmark.operators.joins import skew_join
from trailmark.operators.movement import BY_PHONE
from trailmark.operators.phone_rules import PhoneRules
from trailmark.operators.timeline import LOOKBACK_FLAG_COLUMN, union_with_lookback
from trailmark.schemas import DOUBLE, LONG, build_struct
from trailmark.session import run_concurrently
from trailmark.sources.history import KeyedHistory
from trailmark.sources.marks import SELECTED_COLUMN, marked
from trailmark.sources.raw import RawEvents
from trailmark.sources.scratch import staged
from trailmark.sources.tables import MIN_BUCKETS, UserTable

# The batch and streaming jobs number their runs independently, so each needs its own history.
BATCH_HISTORY = "history"
LIVE_HISTORY = "live_history"

_COVERAGE_ID = ["user_id", "level_xy"]


class PlayerMaps:
    """The explored ``tiles`` and ``coverage`` keys of all users, stored under one path.

    Records dated at or before a user's reset are excluded from all subsequent loads.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = MIN_BUCKETS):
        self.spark = spark
        self.path = path
        self.tiles = UserTable(spark, f"{path}/tiles", EXPLORED_TILE_SCHEMA, buckets)
        self.coverage = UserTable(
            spark, f"{path}/coverage", COVERAGE_KEY_SCHEMA, buckets
        )
        self.cutoffs = Cutoffs.of(spark, path)

    def history(
        self, name: str = BATCH_HISTORY, rules: PhoneRules = PhoneRules()
    ) -> KeyedHistory:
        """Return the state store of each phone's latest fixes, sized to the lookback that the rules need."""
        point_schema = build_struct(
            timestamp=LONG, fix_id=LONG, latitude=DOUBLE, longitude=DOUBLE
        )
        return KeyedHistory(
            self.spark, f"{self.path}/{name}", BY_PHONE, point_schema, rules.history - 1
        )

    def explore(
        self,
        fixes: DataFrame,
        players: DataFrame,
        regions: DataFrame,
        saved_tiles: DataFrame,
        events: RawEvents,
        rules: PhoneRules = PhoneRules(),
        run: int | None = None,
    ) -> None:
        """Filter and validate the fixes, award new tiles, and record each outcome as a game event.

        A tile in ``saved_tiles``, or one discovered by another fix in an earlier run, counts as a revisit.
        A fix that discovered its tile in an earlier run is credited with it again, so a rerun completes
        partial output without creating duplicates. For consecutive time slices, pass increasing ``run``
        numbers: each phone's history then carries over, and the result matches a single run over all slices.
        """
        admitted = admit_fixes(self.cutoffs.since(fixes, "timestamp"), players, regions)
        saved_tile_keys = select_stored_tile_keys(
            self.cutoffs.since(saved_tiles, "saved_ms")
        )

        def stage_and_award(validated_fixes: DataFrame) -> None:
            with staged(validated_fixes) as staged_fixes:
                self.award(
                    staged_fixes,
                    partial(events.insert_missing, keys=EVENT_KEY),
                    rules,
                    saved_tile_keys,
                )

        if run is None:
            stage_and_award(validate_fixes(admitted, rules))
            return
        history = self.history(BATCH_HISTORY, rules)
        with staged(
            union_with_lookback(
                history.recall(fixes, run).join(fixes, "fix_id", "left_anti"), admitted
            )
        ) as fixes_with_lookback:
            stage_and_award(
                validate_fixes(fixes_with_lookback, rules).filter(
                    ~F.col(LOOKBACK_FLAG_COLUMN)
                )
            )
            history.remember(fixes_with_lookback, run)

    def award(
        self,
        validated_fixes: DataFrame,
        publish: Callable[[DataFrame], None],
        rules: PhoneRules,
        excluded_tiles: DataFrame | None = None,
    ) -> None:
        """Store the tiles and coverage keys discovered by the fixes, and ``publish`` the game events for all fixes.

        The fixes must be ``staged``. Only the stored tiles of their users are read. ``excluded_tiles`` lists
        additional tiles that can't be awarded.
        """
        stored_tiles = self.tiles.read_users(validated_fixes).filter(
            F.col("tile_z") == GAME_ZOOM
        )
        new_discoveries = discoveries(
            validated_fixes,
            (
                select_stored_tile_keys(stored_tiles)
                if excluded_tiles is None
                else select_stored_tile_keys(stored_tiles).unionByName(excluded_tiles)
            ),
        )
        # Stored discoveries from one minute before the earliest fix onwards count towards the exploration rate.
        start_ms = (
            None
            if self.tiles.is_new()
            else validated_fixes.agg(F.min("timestamp")).first()[0]
        )
        recent_tiles = stored_tiles.filter(
            F.isnotnull("fix_id") & (F.col("first_ms") + MINUTE_MS > F.lit(start_ms))
        )
        lookback_discoveries = recent_tiles.withColumnRenamed(
            "first_ms", "timestamp"
        ).select(new_discoveries.columns)
        with (
            staged(
                union_with_lookback(lookback_discoveries, new_discoveries)
            ) as all_discoveries,
            marked(
                validated_fixes,
                lambda fixes: fixes.join(all_discoveries, "fix_id", "left_semi"),
            ) as marked_fixes,
        ):
            awarded = flag_rapid_exploration(all_discoveries, rules).filter(
                ~F.col(LOOKBACK_FLAG_COLUMN)
            )
            run_concurrently(
                self.spark,
                lambda: self.tiles.append(discovered_tiles(awarded)),
                lambda: self.coverage.insert_missing(
                    build_discovery_pyramid(discovered_tiles(all_discoveries)),
                    _COVERAGE_ID,
                ),
                lambda: publish(
                    build_exploration_events(
                        with_fix_outcomes(
                            marked_fixes, F.col(SELECTED_COLUMN), all_discoveries, rules
                        ),
                        rules,
                    )
                ),
            )
        run_concurrently(self.spark, self.tiles.regroup, self.coverage.regroup)

    def upsert(self, tiles: DataFrame) -> None:
        """Upsert explored tiles, keeping one row per key. Unchanged buckets aren't rewritten."""
        if self.tiles.is_new():
            self.tiles.append(merge_tiles(tiles))
            return
        with staged(
            find_changed_tiles(self.tiles.read_users(tiles), tiles)
        ) as changed_tiles:
            self.tiles.rewrite(
                changed_tiles, lambda df: merge_tiles(df.unionByName(changed_tiles))
            )

    def merge_snapshot(self, saved_tiles: DataFrame) -> None:
        """Merge the server's tile snapshot and add coverage keys around the tiles' center points.

        A center's coverage keys are written before its tile, so centers already in the tiles table can be skipped.
        """
        saved_tiles = self.cutoffs.since(saved_tiles, "saved_ms")
        tiles_with_center = self.tiles.read_users(saved_tiles).filter(
            F.isnotnull("center_ms")
        )
        existing_centers = tiles_with_center.selectExpr(
            "user_id", "struct(lat, lng) AS center_point"
        )
        self.coverage.insert_missing(
            center_pyramid(
                skew_join(
                    saved_tiles, existing_centers, existing_centers.columns, "left_anti"
                )
            ),
            _COVERAGE_ID,
        )
        self.upsert(snapshot_tiles(saved_tiles))

    def reset(self, requests: DataFrame) -> None:
        """Delete each requesting user's tiles, coverage and position history up to the time of the request."""
        self.cutoffs.add(requests)

        def purge_position_history(history: KeyedHistory) -> None:
            affected_users = with_cleared_flag(
                history.points(), requests, "timestamp"
            ).filter("cleared")
            history.forget(
                affected_users, partial(self.cutoffs.since, time_ms="timestamp")
            )

        run_concurrently(
            self.spark,
            lambda: reset_users(self.tiles, requests, "first_ms"),
            lambda: reset_users(self.coverage, requests, F.col("date") * SECOND_MS),
            *[
                partial(purge_position_history, self.history(name))
                for name in (BATCH_HISTORY, LIVE_HISTORY)
            ],
        )
        # A deleted key at a coarse zoom level may also cover a remaining tile, so restore those tiles' keys.
        remaining_tiles = self.tiles.read_users(requests)
        centers = remaining_tiles.selectExpr(
            "user_id", "struct(lat, lng) AS center_point", "center_ms AS saved_ms"
        ).dropna()
        for coverage_keys in (
            center_pyramid(centers),
            build_discovery_pyramid(
                remaining_tiles.filter(F.col("origin") != ORIGIN_SAVED)
            ),
        ):
            self.coverage.insert_missing(coverage_keys, _COVERAGE_ID)
