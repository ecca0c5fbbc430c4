"""Readers for the game's input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from trailmark import schemas

INPUT_TABLES = {
    "game_events": schemas.GAME_EVENTS,
    "stream_records": schemas.STREAM_RECORDS,
    "upload_batches": schemas.UPLOAD_BATCHES,
    "gps_fixes": schemas.GPS_FIXES,
    "saved_tiles": schemas.SAVED_TILES,
    "blocked_regions": schemas.BLOCKED_REGIONS,
    "players": schemas.PLAYERS,
    "devices": schemas.DEVICES,
    "reset_requests": schemas.RESET_REQUESTS,
    "experiments": schemas.EXPERIMENTS,
    "stored_assignments": schemas.STORED_ASSIGNMENTS,
    "conversion_calls": schemas.CONVERSION_CALLS,
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_input(spark, data_dir, table_name) for table_name in table_names]
