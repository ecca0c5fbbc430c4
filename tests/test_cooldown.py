import json
import random

import pytest

from tests.builders import column, make_df
from tests.compare import assert_matches_sql
from trailmark.operators.cooldown import Cooldown, apply_cooldown
from trailmark.plans import fraud, fraud_sql
from trailmark.schemas import DOUBLE, LONG, STRING, build_struct

ALERT_SCHEMA = build_struct(
    user_id=STRING, alert_type=STRING, timestamp=LONG, event_id=LONG, risk_score=DOUBLE
)


def expected_published_ids(alerts: list[tuple]) -> list[int]:
    expiry_by_key, published_ids = {}, []
    for user, alert_type, time, event_id, score in sorted(alerts):
        if score >= 90 or time >= expiry_by_key.get((user, alert_type), time):
            expiry_by_key[user, alert_type] = time + (
                60_000 if score >= 90 else 300_000
            )
            published_ids.append(event_id)
    return sorted(published_ids)


def test_urgent_alert_bypasses_and_can_shorten_cooldown(spark):
    series = [
        (0, 70),
        (100, 70),
        (299, 70),
        (300, 70),
        (310, 95),
        (320, 90),
        (379, 70),
        (380, 70),
    ]
    alerts_df = make_df(
        spark,
        ALERT_SCHEMA,
        [("ann", "speed", second * 1000, second, score) for second, score in series],
    )
    assert column(apply_cooldown(alerts_df), "event_id") == [0, 300, 310, 320, 380]


@pytest.mark.parametrize("slice_ms", [7_000, 300_000, 1_000_000])
@pytest.mark.parametrize("urgent_share", [0.0, 0.03])
def test_cooldown_on_continuous_alerts_is_independent_of_slice_size(
    cramped, slice_ms, urgent_share
):
    rng = random.Random(slice_ms)
    alerts = [
        (
            rng.choice(["bot", "bot", "other bot", f"user{rng.randrange(50)}"]),
            rng.choice(["speed", "speed", "accuracy"]),
            rng.randint(-200, 600) * 10_000,
            event_id,
            95.0 if rng.random() < urgent_share else 70.0,
        )
        for event_id in range(3000)
    ]
    published_df = apply_cooldown(
        make_df(cramped, ALERT_SCHEMA, alerts), Cooldown(slice_ms=slice_ms)
    )
    assert column(published_df, "event_id") == expected_published_ids(alerts)


def test_empty_input_publishes_no_alerts(spark):
    assert apply_cooldown(make_df(spark, ALERT_SCHEMA)).count() == 0


def test_cooldown_plan_matches_recursive_sql(spark, cramped, data_dir, rough_dir):
    for session, input_dir in ((spark, data_dir), (cramped, rough_dir)):
        published_df = fraud.alert_cooldown(session, input_dir)
        assert assert_matches_sql(
            published_df.drop("subject", "message"),
            fraud_sql.PUBLISHED_ALERTS,
            input_dir,
        )
        for row in published_df.collect():
            message = json.loads(row["message"])
            assert row["alert_type"] in row["subject"] and message["details"]
            assert all(
                message[name] == row[name]
                for name in (
                    "alert_type",
                    "user_id",
                    "risk_score",
                    "timestamp",
                    "severity",
                )
            )
