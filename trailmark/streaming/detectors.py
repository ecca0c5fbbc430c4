"""Streaming fraud detection, in either arrival order or event-time (device clock) order.

Both detectors apply the batch rules to each micro-batch, preceded by a few lookback rows per user.
Only those rows go through Spark's state store, which looks up just the users in the batch. The pings
themselves bypass it, so signed-out traffic or a burst from one account is distributed across the
cluster like any other input.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trailmark.functions.clock import MINUTE_MS
from trailmark.jobs.fraud_scan import ALERT_SCHEMA, PING_POINT_SCHEMA
from trailmark.operators.alerts import PUBLISHED_ALERT_SCHEMA, format_alerts
from trailmark.operators.cooldown import SERIES_KEY, Cooldown, apply_cooldown
from trailmark.operators.decoding import (
    select_accepted_pings,
    decode_pings,
    select_undecodable_records,
    drop_decoded_payloads,
)
from trailmark.operators.movement import BY_ARRIVAL, BY_USER
from trailmark.operators.server_rules import (
    UPDATE_RATE_WINDOW,
    ServerRules,
    fraud_alerts,
)
from trailmark.operators.timeline import (
    LOOKBACK_FLAG_COLUMN,
    WEIGHT_COLUMN,
    Timeline,
    union_with_lookback,
)
from trailmark.schemas import DOUBLE, LONG, STREAM_RECORDS, STRING, build_struct
from trailmark.session import run_concurrently
from trailmark.sources.batches import BatchLog, KeyedTable
from trailmark.sources.scratch import staged
from trailmark.streaming.base import ClockedJob, StreamJob, get_prior_context

_QUARANTINE_SCHEMA = build_struct(STREAM_RECORDS, status=STRING, reason=STRING)
_POINT_SCHEMA = build_struct(PING_POINT_SCHEMA, arrived_ms=LONG, user_id=STRING)
_PING_SCHEMA = build_struct(_POINT_SCHEMA, accuracy=DOUBLE)
_LAST_PUBLISHED_SCHEMA = build_struct(
    user_id=STRING, alert_type=STRING, arrived_ms=LONG, event_id=LONG, risk_score=DOUBLE
)


class _BaseDetector(StreamJob):
    def __init__(self, spark: SparkSession, path: str, rules: ServerRules):
        super().__init__(spark, path)
        self.rules = rules
        self.quarantine = BatchLog(spark, f"{self.path}/quarantine", _QUARANTINE_SCHEMA)

    def _with_context(
        self, records: DataFrame, timeline: Timeline, state_filter: Column
    ) -> DataFrame:
        """Decode the records and union them with rows holding their users' ``context`` from earlier batches."""
        decoded = drop_decoded_payloads(decode_pings(records))
        points = (
            select_accepted_pings(decoded)
            .filter(state_filter)
            .select(_POINT_SCHEMA.names)
        )
        context = get_prior_context(
            points, timeline, self.rules.history, UPDATE_RATE_WINDOW
        )
        return decoded.unionByName(
            context.select(F.struct("*").alias("context")), allowMissingColumns=True
        )

    @contextmanager
    def _parted(
        self, batch_df: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame, int, int | None]]:
        """Stage a batch and yield its decoded records, user context, row count, and latest arrival or heartbeat time."""
        observation = Observation()
        metrics = F.count("*").alias("rows"), F.unix_millis(F.max("arrived_at")).alias(
            "latest_ms"
        )
        with staged(batch_df.observe(observation, *metrics), self.spark) as staged_df:
            context = staged_df.filter(F.isnotnull("context")).select("context.*")
            yield staged_df.filter(F.isnotnull("record_id")), context, observation.get[
                "rows"
            ], observation.get["latest_ms"]


class ArrivalOrderDetector(_BaseDetector):
    """Evaluates pings immediately in arrival order and publishes alerts not suppressed by the cooldown.

    The update rate and the cooldown use server time. An out-of-order ping has a negative time delta.
    Each alert is published once, as JSON, to ``alerts``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        alert_path: str | None = None,
        rules: ServerRules = ServerRules(),
        cooldown: Cooldown = Cooldown(),
    ):
        super().__init__(spark, path, rules)
        self.cooldown = cooldown
        self.alerts = BatchLog(
            spark, alert_path or f"{self.path}/alerts", PUBLISHED_ALERT_SCHEMA, "json"
        )
        self.cooling = KeyedTable(
            spark, f"{self.path}/cooldowns", _LAST_PUBLISHED_SCHEMA, SERIES_KEY
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._with_context(
            stream, BY_ARRIVAL, F.lit(True)
        ).writeStream.foreachBatch(self._process)

    def _process(self, batch_df: DataFrame, batch: int) -> None:
        with self._parted(batch_df) as (decoded, context, row_count, now_ms):
            run_concurrently(
                self.spark,
                lambda: self._publish(
                    union_with_lookback(context, select_accepted_pings(decoded)),
                    row_count,
                    batch,
                    now_ms,
                ),
                lambda: self.quarantine.write(
                    select_undecodable_records(decoded), batch
                ),
            )

    def _publish(
        self,
        pings_with_lookback: DataFrame,
        row_count: int,
        batch: int,
        now_ms: int | None,
    ) -> None:
        # An active cooldown is stored as the alert that triggered it. Prepending that alert to the
        # batch's alerts makes it the first in its series, which restores the same cooldown.
        active_cooldowns = self.cooling.read(batch)
        new_alerts = fraud_alerts(
            pings_with_lookback, self.rules, BY_ARRIVAL.of_at_most(row_count)
        ).filter(~F.col(LOOKBACK_FLAG_COLUMN))
        with staged(union_with_lookback(active_cooldowns, new_alerts)) as alerts:
            unsuppressed = apply_cooldown(alerts, self.cooldown, "arrived_ms").filter(
                ~F.col(LOOKBACK_FLAG_COLUMN)
            )
            self.alerts.write(
                format_alerts(unsuppressed, self.rules, "arrived_ms"), batch
            )

        published = self.alerts.read([batch]).withColumnRenamed(
            "published_ms", "arrived_ms"
        )
        latest_alerts = Timeline(SERIES_KEY, "arrived_ms").latest(
            active_cooldowns.unionByName(published.select(active_cooldowns.columns)), 1
        )
        self.cooling.replace(
            (
                latest_alerts
                if now_ms is None
                else latest_alerts.filter(self.cooldown.expiry("arrived_ms") > now_ms)
            ),
            batch,
        )


class EventTimeDetector(_BaseDetector, ClockedJob):
    """Evaluates pings in event-time order, so late delivery does not cause false alerts.

    Pings whose timestamp is more than ``tolerance_ms`` from their arrival time go to ``set_aside``.
    The rest are buffered until no earlier ping can arrive, which delays alerts by about ``tolerance_ms``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: ServerRules = ServerRules(),
        tolerance_ms: int = 2 * MINUTE_MS,
    ):
        super().__init__(spark, path, rules)
        self.tolerance_ms = tolerance_ms
        self.alerts = BatchLog(spark, f"{self.path}/alerts", ALERT_SCHEMA)
        self.set_aside = BatchLog(spark, f"{self.path}/mistimed", _PING_SCHEMA)
        self.waiting = KeyedTable(
            spark, f"{self.path}/waiting", _PING_SCHEMA, ["event_id"]
        )
        # The state store records a ping on arrival, before it is evaluated. While a user has buffered
        # pings, this table holds the context built from their evaluated pings only.
        self.judged = KeyedTable(
            spark,
            f"{self.path}/judged",
            build_struct(_POINT_SCHEMA, **{WEIGHT_COLUMN: LONG}),
            ["event_id"],
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        records_with_context = self._with_context(stream, BY_USER, self._timely())
        return self._with_ticks(
            records_with_context, "arrived_at"
        ).writeStream.foreachBatch(self._process)

    def _timely(self) -> Column:
        arrived_ms = F.col("arrived_ms")
        return F.col("timestamp").between(
            arrived_ms - self.tolerance_ms, arrived_ms + self.tolerance_ms
        )

    def _process(self, batch_df: DataFrame, batch: int) -> None:
        with self._parted(batch_df) as (decoded, context, _, now_ms):
            pings = select_accepted_pings(decoded)
            buffered = self.waiting.read(batch)
            pending = buffered.unionByName(pings.filter(self._timely()))
            is_ready = (
                F.lit(False)
                if now_ms is None
                else F.col("timestamp") < now_ms - self.tolerance_ms
            )
            unbuffered_context = context.join(
                buffered.select("user_id").distinct(), "user_id", "left_anti"
            )
            with staged(
                union_with_lookback(
                    unbuffered_context.unionByName(self.judged.read(batch)),
                    pending.filter(is_ready),
                )
            ) as pings_with_lookback:
                evaluated_context = BY_USER.context(
                    pings_with_lookback.select(context.columns),
                    self.rules.history,
                    UPDATE_RATE_WINDOW,
                )
                pending_users = pending.filter(~is_ready).select("user_id").distinct()
                run_concurrently(
                    self.spark,
                    lambda: self.alerts.write(
                        fraud_alerts(pings_with_lookback, self.rules).filter(
                            ~F.col(LOOKBACK_FLAG_COLUMN)
                        ),
                        batch,
                    ),
                    lambda: self.judged.replace(
                        evaluated_context.join(pending_users, "user_id", "left_semi"),
                        batch,
                    ),
                    lambda: self.waiting.replace(pending.filter(~is_ready), batch),
                    lambda: self.set_aside.write(pings.filter(~self._timely()), batch),
                    lambda: self.quarantine.write(
                        select_undecodable_records(decoded), batch
                    ),
                )
