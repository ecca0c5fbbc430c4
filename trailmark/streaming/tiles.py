"""Streaming jobs that update player maps from GPS fixes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trailmark.functions.columns import all_not_null, fill_null
from trailmark.jobs.maps import LIVE_HISTORY, PlayerMaps
from trailmark.operators.admission import admit_fixes
from trailmark.operators.envelopes import EVENT_KEY
from trailmark.operators.exploration import (
    USER_TILE_KEY,
    select_stored_tile_keys,
    validate_fixes,
    with_tiles,
)
from trailmark.operators.joins import skew_join
from trailmark.operators.movement import BY_PHONE
from trailmark.operators.phone_rules import PhoneRules
from trailmark.operators.timeline import LOOKBACK_FLAG_COLUMN, union_with_lookback
from trailmark.schemas import (
    BOOLEAN,
    DOUBLE,
    GPS_FIXES,
    INT,
    LONG,
    STRING,
    build_struct,
)
from trailmark.session import run_concurrently
from trailmark.sources.batches import BatchLog, KeyedTable
from trailmark.sources.files import Location
from trailmark.sources.raw import RawEvents
from trailmark.sources.scratch import staged
from trailmark.sources.tables import create_empty_df
from trailmark.sources.warehouse import Warehouse
from trailmark.streaming.base import StreamJob

_USER_TILE_SCHEMA = build_struct(user_id=STRING, tile_x=INT, tile_y=INT)
_VISITS_SCHEMA = build_struct(
    _USER_TILE_SCHEMA, is_new=BOOLEAN, first_fix_id=LONG, first_ms=LONG, last_ms=LONG
)
_REJECTED_FIX_SCHEMA = build_struct(GPS_FIXES, reason=STRING, risk_score=DOUBLE)

_SEED_BATCH_ID = -1


def _merge_visits(visits: DataFrame) -> DataFrame:
    first_visit = F.min(
        F.when(F.isnotnull("first_ms"), F.struct("first_ms", "first_fix_id"))
    )
    return visits.groupBy(USER_TILE_KEY).agg(
        F.bool_and("is_new").alias("is_new"),
        first_visit["first_fix_id"].alias("first_fix_id"),
        first_visit["first_ms"].alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
    )


class LiveTileVisits(StreamJob):
    """Tracks each user's first and last visit per tile, in a table seeded with ``saved_tiles``.

    Rows are merged with min and max, so duplicates and arrival order do not affect the result.
    """

    def __init__(self, spark: SparkSession, path: str, saved_tiles: DataFrame):
        super().__init__(spark, path)
        self.saved = saved_tiles
        self.table = KeyedTable(
            spark,
            f"{self.path}/tiles",
            _VISITS_SCHEMA,
            USER_TILE_KEY,
            merge=_merge_visits,
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        existing_tiles = (
            select_stored_tile_keys(self.saved)
            .distinct()
            .withColumn("is_new", F.lit(False))
        )
        if not self.table.log.batches():
            seed = existing_tiles.unionByName(
                create_empty_df(self.spark, _VISITS_SCHEMA), allowMissingColumns=True
            )
            self.table.replace(seed, _SEED_BATCH_ID)
        visits = with_tiles(
            stream.filter(all_not_null("latitude", "longitude"))
        ).selectExpr(
            *USER_TILE_KEY,
            "true AS is_new",
            "fix_id AS first_fix_id",
            "timestamp AS first_ms",
            "timestamp AS last_ms",
        )
        return visits.writeStream.foreachBatch(
            lambda batch_df, batch: self.table.upsert(_merge_visits(batch_df), batch)
        )


class LiveExploration(StreamJob):
    """Streaming version of the exploration job. It awards the same tiles as the batch job and never revokes one.

    Each batch updates the tiles and coverage in ``maps``, which is seeded with ``saved_tiles``, and
    appends its game events to ``events``. If a ``warehouse`` is given, the events are also written
    directly to the dashboard's tables, and no other job should load them there.

    Fixes must arrive in event-time order. A fix older than its device's latest can no longer be
    validated and goes to ``out_of_order``, unless it duplicates a fix in the stored history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        players: DataFrame,
        regions: DataFrame,
        saved_tiles: DataFrame,
        rules: PhoneRules = PhoneRules(),
        map_path: str | None = None,
        raw_path: str | None = None,
        warehouse: Warehouse | None = None,
    ):
        super().__init__(spark, path)
        self.players = players
        self.regions = regions
        self.saved = saved_tiles
        self.rules = rules
        self.maps = PlayerMaps(spark, map_path or f"{self.path}/maps")
        self.events = RawEvents(spark, raw_path or f"{self.path}/raw")
        self.warehouse = warehouse
        self.rejected = BatchLog(spark, f"{self.path}/rejected", _REJECTED_FIX_SCHEMA)
        self.out_of_order = BatchLog(spark, f"{self.path}/out_of_order", GPS_FIXES)
        self.history = self.maps.history(LIVE_HISTORY, rules)

    def discoveries(self) -> DataFrame:
        """Return the map tiles that were awarded for a GPS fix."""
        return self.maps.tiles.read().filter(F.isnotnull("fix_id"))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        seed_marker = Location(self.spark, f"{self.path}/seeded")
        if not seed_marker.exists():
            self.maps.merge_snapshot(self.saved)
            seed_marker.claim()
        return stream.writeStream.foreachBatch(self._process)

    def _process(self, fixes: DataFrame, batch: int) -> None:
        fixes_since_cutoff = self.maps.cutoffs.since(fixes, "timestamp")
        with (
            staged(
                admit_fixes(fixes_since_cutoff, self.players, self.regions), self.spark
            ) as admitted,
            staged(self.history.recall(admitted, batch)) as lookback,
        ):
            sort_key = F.struct("timestamp", "fix_id")
            high_water_marks = lookback.groupBy(*BY_PHONE.keys).agg(
                F.max(sort_key).alias("mark")
            )
            # Fixes newer than every lookback row can skip the join with their device's high-water mark.
            is_after_lookback = fill_null(
                F.col("timestamp") > F.lit(lookback.agg(F.max("timestamp")).first()[0]),
                True,
            )
            fixes_with_marks = skew_join(
                admitted.filter(~is_after_lookback),
                high_water_marks,
                BY_PHONE.keys,
                "left",
            )
            in_order_fixes = fixes_with_marks.filter(
                F.isnull("mark") | (sort_key > F.col("mark"))
            ).drop("mark")
            out_of_order_fixes = fixes_with_marks.filter(
                sort_key <= F.col("mark")
            ).join(lookback, "fix_id", "left_anti")
            with staged(
                union_with_lookback(
                    lookback,
                    in_order_fixes.unionByName(admitted.filter(is_after_lookback)),
                )
            ) as fixes_with_lookback:
                run_concurrently(
                    self.spark,
                    lambda: self._judge(fixes_with_lookback, batch),
                    lambda: self.history.remember(fixes_with_lookback, batch),
                    lambda: self.out_of_order.write(out_of_order_fixes, batch),
                )

    def _judge(self, fixes_with_lookback: DataFrame, batch: int) -> None:
        with staged(
            validate_fixes(fixes_with_lookback, self.rules).filter(
                ~F.col(LOOKBACK_FLAG_COLUMN)
            )
        ) as validated:
            run_concurrently(
                self.spark,
                lambda: self.maps.award(
                    validated, partial(self._publish, batch=batch), self.rules
                ),
                lambda: self.rejected.write(validated.filter("rejected"), batch),
            )

    def _publish(self, game_events: DataFrame, batch: int) -> None:
        is_retry = not self.is_first_attempt(batch)
        with staged(game_events) as events:
            writes = [
                lambda: self.events.append(
                    self.events.missing(events, EVENT_KEY) if is_retry else events
                )
            ]
            if self.warehouse:
                writes.append(partial(self.warehouse.add_events, events, is_retry))
            run_concurrently(self.spark, *writes)
