"""Data quality queries for the log and the reports derived from it."""

from pyspark.sql import DataFrame, SparkSession

from reprobe.operators import identity, profiling, report_audits, sessions, silences
from reprobe.plans import inputs
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.tables import read_table


def station_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count runs per station for each top model, highest volume first."""
    return profiling.station_volume(inputs.runs(spark, data_dir, settings), settings)


def error_code_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the observed error codes with their frequency and documented meaning."""
    error_codes = read_table(spark, data_dir, "error_codes")
    return profiling.error_code_profile(
        inputs.runs(spark, data_dir, settings), error_codes
    )


def line_log_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count missing serials, malformed values, duplicates and late rows per filing day and line."""
    return profiling.line_log_quality(inputs.load_raw_log(spark, data_dir, settings))


def filing_delays(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each line's filing delay in days, which determines the lookback a report needs."""
    return profiling.filing_delays(inputs.runs(spark, data_dir, settings))


def silent_tester_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find days when a tester logged nothing on an active line, and what late uploads backfill."""
    late_uploads = read_table(spark, data_dir, "late_uploads")
    return silences.silent_tester_days(
        inputs.load_raw_log(spark, data_dir, settings), late_uploads, settings
    )


def shared_serials(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find serials logged under multiple models, whose runs get mixed during classification."""
    return profiling.shared_serials(inputs.runs(spark, data_dir, settings))


def third_failure_code_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report where the code for a third consecutive failure is missing or incorrectly set."""
    return profiling.third_failure_code_audit(
        inputs.runs(spark, data_dir, settings), settings
    )


def device_identity_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group serials linked by shared case or device numbers to track histories across repairs."""
    return identity.device_identity_groups(
        inputs.load_raw_log(spark, data_dir, settings)
    )


def serial_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find repaired devices that returned under a new serial, which retest sessions miss."""
    return identity.serial_changes(
        inputs.load_raw_log(spark, data_dir, settings), settings
    )


def repeat_unit_histories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the full numbered history of every unit with repeated runs, for manual review."""
    return sessions.repeat_unit_histories(
        inputs.load_sequenced_runs(spark, data_dir, settings), settings
    )


def route_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find stations with no position, several positions or several names, which distort reports."""
    return report_audits.route_conflicts(
        inputs.runs(spark, data_dir, settings), settings
    )


def unclassified_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find retry groups that match no alarm class and are therefore omitted from the reports."""
    return report_audits.unclassified_groups(
        inputs.load_sequenced_runs(spark, data_dir, settings), settings
    )


def duplicate_effect_on_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report where duplicate rows distort the retry metrics."""
    return report_audits.duplicate_effect_on_rates(
        inputs.runs(spark, data_dir, settings), settings
    )


def check_piece_effect_on_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report where check pieces and placeholder serials distort the retry metrics."""
    alarms = inputs.load_retry_alarms(spark, data_dir, settings)
    check_pieces = read_table(spark, data_dir, "check_pieces")
    return report_audits.check_piece_effect_on_rates(alarms, check_pieces)


def retest_gap_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how retest and alarm counts vary with the gap threshold that defines a retest."""
    return report_audits.retest_gap_sensitivity(
        inputs.load_sequenced_runs(spark, data_dir, settings)
    )
