"""Query plans for experiment targeting, assignment, attribution and analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trailmark.jobs.experiments import ExperimentLedger
from trailmark.operators import experiment_stats, experiments
from trailmark.plans.common import AS_OF, create_temp_raw_events, read_events
from trailmark.sources.inputs import read_input, read_inputs
from trailmark.sources.scratch import create_scratch_dir

# Feature flags that experiments can override, with the defaults for users not in any experiment.
FLAG_DEFAULTS = {"enabled": "true", "reward_multiplier": "1", "theme": "standard"}


def _read_first_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.get_first_assignments(
        read_input(spark, data_dir, "stored_assignments")
    )


def _create_ledger(spark: SparkSession) -> ExperimentLedger:
    return ExperimentLedger(spark, create_scratch_dir(spark, "experiments"))


def user_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's targeting attributes: profile fields and device model."""
    return experiments.build_user_attributes(
        *read_inputs(spark, data_dir, "players", "devices")
    )


def active_experiments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the experiments that are active at ``as_of``."""
    active_df = experiments.filter_active_experiments(
        read_input(spark, data_dir, "experiments"), as_of
    )
    return active_df.select(
        "test_name",
        "test_id",
        "traffic_allocation",
        "start_date",
        "end_date",
        "primary_metric",
    )


def target_users(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the users who match each active experiment's targeting rules."""
    active_df = experiments.filter_active_experiments(
        read_input(spark, data_dir, "experiments"), as_of
    )
    return experiments.target_users(user_attributes(spark, data_dir), active_df).select(
        "user_id", "test_name", "test_id"
    )


def bucket_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's hash, traffic allocation status and variant for every experiment."""
    players_df, definitions_df = read_inputs(spark, data_dir, "players", "experiments")
    buckets_df = experiments.bucket_users(
        players_df.select("user_id"), experiments.get_latest_definitions(definitions_df)
    )
    return buckets_df.select(
        "user_id",
        "test_name",
        "user_hash",
        "in_traffic",
        "variant.variant_id",
        "variant.variant_name",
    )


def sticky_assignments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the assignments the assignment job would store, without writing anything (dry run)."""
    definitions_df, stored_assignments_df = read_inputs(
        spark, data_dir, "experiments", "stored_assignments"
    )
    return experiments.resolve_sticky_assignments(
        user_attributes(spark, data_dir), definitions_df, stored_assignments_df, as_of
    ).drop("config")


def assign_experiments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the assignment job and return the stored assignments."""
    store = _create_ledger(spark)
    definitions_df, stored_assignments_df = read_inputs(
        spark, data_dir, "experiments", "stored_assignments"
    )
    store.assign(
        user_attributes(spark, data_dir),
        definitions_df,
        stored_assignments_df,
        as_of,
        create_temp_raw_events(spark),
    )
    return store.assignments.read().drop("config")


def resolve_feature_flags(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Resolve each user's effective feature flag values for every experiment."""
    players_df, definitions_df, stored_assignments_df = read_inputs(
        spark, data_dir, "players", "experiments", "stored_assignments"
    )
    assignments_df = experiments.resolve_sticky_assignments(
        user_attributes(spark, data_dir), definitions_df, stored_assignments_df, as_of
    )
    return experiments.resolve_feature_flags(
        players_df, definitions_df, assignments_df, FLAG_DEFAULTS, "treatment"
    )


def attribute_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the attribution job and return the attributed conversions."""
    store = _create_ledger(spark)
    store.attribute(
        read_input(spark, data_dir, "conversion_calls"),
        create_temp_raw_events(spark),
        _read_first_assignments(spark, data_dir),
    )
    return store.conversions.read()


def experiment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate per variant, with lift and statistical significance relative to the control."""
    definitions_df, conversion_calls_df = read_inputs(
        spark, data_dir, "experiments", "conversion_calls"
    )
    return experiment_stats.compute_experiment_lift(
        _read_first_assignments(spark, data_dir), definitions_df, conversion_calls_df
    ).drop("metric_name")


def secondary_metric_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rate, lift and significance per variant for each experiment's secondary metrics."""
    definitions_df, conversion_calls_df = read_inputs(
        spark, data_dir, "experiments", "conversion_calls"
    )
    return experiment_stats.compute_experiment_lift(
        _read_first_assignments(spark, data_dir),
        definitions_df,
        conversion_calls_df,
        secondary=True,
    )


def assignment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users per experiment whose variant differs across devices or from what the current definition assigns."""
    return experiment_stats.assignment_conflicts(
        *read_inputs(spark, data_dir, "stored_assignments", "experiments")
    )


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each experiment for sample ratio mismatch (SRM) against its configured variant weights."""
    return experiment_stats.sample_ratio_check(
        _read_first_assignments(spark, data_dir),
        read_input(spark, data_dir, "experiments"),
    )


def experiment_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post-assignment guardrail metrics (engagement and fraud reports) per variant."""
    return experiment_stats.experiment_guardrails(
        _read_first_assignments(spark, data_dir), read_events(spark, data_dir)
    )
