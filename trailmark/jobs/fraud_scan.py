"""Apply the server-side fraud rules to historical pings in incremental batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.operators.movement import BY_USER
from trailmark.operators.server_rules import (
    UPDATE_RATE_WINDOW,
    ServerRules,
    fraud_alerts,
)
from trailmark.operators.timeline import LOOKBACK_FLAG_COLUMN, union_with_lookback
from trailmark.schemas import DOUBLE, LONG, STRING, build_struct
from trailmark.session import run_concurrently
from trailmark.sources.batches import BatchLog
from trailmark.sources.history import KeyedHistory
from trailmark.sources.scratch import staged

PING_POINT_SCHEMA = build_struct(
    timestamp=LONG, event_id=LONG, latitude=DOUBLE, longitude=DOUBLE
)
ALERT_SCHEMA = build_struct(
    event_id=LONG, alert_type=STRING, user_id=STRING, timestamp=LONG, risk_score=DOUBLE
)


class IncrementalFraudScan:
    """Produces the same alerts as a full scan while processing each ping only once.

    State between runs is limited to 16 rows per user: the last ten pings and the counts for the six
    most recent ten-second buckets.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: ServerRules = ServerRules()
    ):
        self.spark = spark
        self.rules = rules
        self.alerts = BatchLog(spark, f"{path}/alerts", ALERT_SCHEMA)
        self.history = KeyedHistory(
            spark,
            f"{path}/history",
            BY_USER,
            PING_POINT_SCHEMA,
            rules.history,
            UPDATE_RATE_WINDOW,
        )

    def run(self, pings: DataFrame, number: int) -> None:
        """Evaluate a batch of pings. Each user's pings must be later than their pings in lower-numbered runs.

        Rerunning with the same ``number`` completes any partial output without creating duplicates.
        """
        with staged(
            union_with_lookback(self.history.recall(pings, number), pings)
        ) as pings_with_lookback:
            run_concurrently(
                self.spark,
                lambda: self.alerts.write(
                    fraud_alerts(pings_with_lookback, self.rules).filter(
                        ~F.col(LOOKBACK_FLAG_COLUMN)
                    ),
                    number,
                ),
                lambda: self.history.remember(pings_with_lookback, number),
            )
