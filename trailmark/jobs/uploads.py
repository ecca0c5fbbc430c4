"""Ingest phone uploads by unpacking each envelope and writing its events to the raw event store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.operators.decoding import ACCEPTED, unpack_event_batches
from trailmark.schemas import INT, LONG, STRING, UPLOAD_BATCHES, build_struct
from trailmark.session import repartition_if_small, run_concurrently
from trailmark.sources.raw import RawEvents
from trailmark.sources.scratch import staged
from trailmark.sources.tables import Table

# Lineage columns: each event's source upload and its position in that upload.
_UPLOAD_METADATA_SCHEMA = build_struct(
    upload_id=LONG, position=INT, batch_id=STRING, app_version=STRING
)
_QUARANTINE_SCHEMA = build_struct(
    UPLOAD_BATCHES, position=INT, batch_id=STRING, app_version=STRING, status=STRING
)


class UploadIngest:
    """Ingests uploads into ``raw_path``. Malformed uploads go to ``quarantine_path`` with their body
    unchanged, and empty ones are also recorded there, so that every upload is accounted for.
    """

    def __init__(self, spark: SparkSession, raw_path: str, quarantine_path: str):
        self.spark = spark
        self.raw = RawEvents(spark, raw_path, _UPLOAD_METADATA_SCHEMA)
        self.quarantine = Table(spark, quarantine_path, _QUARANTINE_SCHEMA, ["status"])

    def run(self, uploads: DataFrame) -> None:
        """Ingest uploads idempotently. For a fully or partially ingested upload, only missing rows are inserted."""
        with staged(unpack_event_batches(repartition_if_small(uploads))) as unpacked:
            is_accepted = F.col("status") == ACCEPTED
            # IDs increase within an upload, so events with equal timestamps keep the phone's order.
            event_id = F.shiftright(F.xxhash64("upload_id"), 1) + F.col("position")
            events = (
                unpacked.filter(is_accepted)
                .withColumn("event_id", event_id)
                .select(self.raw.members.names)
            )
            quarantined = unpacked.filter(~is_accepted).select(_QUARANTINE_SCHEMA.names)
            run_concurrently(
                self.spark,
                lambda: self.raw.insert_missing(events, ["upload_id", "position"]),
                lambda: self.quarantine.insert_missing(quarantined, ["upload_id"]),
            )
