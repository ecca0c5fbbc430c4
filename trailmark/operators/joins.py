"""Join helpers that handle data skew and choose between broadcast and shuffle joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.functions.columns import lane
from trailmark.session import estimate_size_bytes

# Maximum size of an input table that the library gives a broadcast hint.
MAX_BROADCAST_BYTES = 10 << 20


def skew_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``facts`` to ``lookup`` so that adaptive query execution (AQE) can split skewed keys.

    AQE splits a skewed join only if both sides read directly from a shuffle and no downstream
    operator relies on the join's partitioning. An upstream aggregation on the same keys breaks the
    first condition, and a downstream one breaks the second. Adding the keys' hash as an extra join
    key forces dedicated shuffles, so both conditions hold. Key types must match on both sides.
    """
    key_hash = F.xxhash64(*keys)
    join_keys = ["_key_hash", *keys]
    joined = facts.withColumn("_key_hash", key_hash).join(
        lookup.withColumn("_key_hash", key_hash), join_keys, how
    )
    return joined.drop("_key_hash")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``facts`` to the stored table ``lookup``, broadcasting it if small to avoid a shuffle.

    The size is estimated from the table's files. Above ``MAX_BROADCAST_BYTES``, fall back to ``skew_join``.
    """
    if estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return facts.join(F.broadcast(lookup), list(keys), how)
    return skew_join(facts, lookup, keys, how)


def for_each_definition(
    rows: DataFrame,
    definitions: DataFrame,
    spread_by: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Cross join ``rows`` with a configuration table, e.g. to get one row per player and experiment.

    Small definition tables are broadcast. Otherwise, the rows are salted with one salt value per shuffle
    partition and the definitions are replicated for each value, which keeps the shuffle join balanced.
    """
    should_broadcast = estimate_size_bytes(definitions) <= max_broadcast_bytes
    num_salts = (
        1
        if should_broadcast
        else int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salted = rows.withColumn("_lane", lane(num_salts, spread_by))
    replicated = definitions.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(
        replicated.hint("broadcast" if should_broadcast else "merge"), "_lane"
    ).drop("_lane")
