"""The retry and retest reports, their intermediate stages and the jobs that write them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reprobe.jobs import editions, reports
from reprobe.jobs.backfill import backfill_reports
from reprobe.operators import alarms, reporting, sessions, station_order
from reprobe.plans import inputs
from reprobe.settings import DEFAULTS, Settings
from reprobe.sources.tables import read_table
from reprobe.sources.workspace import new_work_folder


def clean_inspections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the typed runs in the analysis window that have a serial number."""
    return inputs.runs(spark, data_dir, settings)


def top_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the highest-volume models, measured by the number of final test runs."""
    return station_order.top_models(inputs.runs(spark, data_dir, settings), settings)


def retry_stations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stations where failed runs of the top models are retried."""
    return station_order.retry_stations(
        inputs.runs(spark, data_dir, settings), settings
    )


def pass_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the passed runs at retry stations, used to infer the typical station order."""
    return station_order.pass_records(inputs.runs(spark, data_dir, settings), settings)


def modal_station_count(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most common number of retry stations passed per unit for each top model."""
    return station_order.modal_station_count(
        inputs.load_routes(spark, data_dir, settings), settings
    )


def pure_pass_units(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the numbered passes of units that passed the modal number of stations once each."""
    return station_order.pure_pass_units(
        inputs.load_routes(spark, data_dir, settings), settings
    )


def station_sequence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the typical station order for each top model."""
    return station_order.station_sequence(
        inputs.load_routes(spark, data_dir, settings), settings
    )


def attach_sequence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the station's step number to each run. Interlocked stations count as one step."""
    return inputs.load_sequenced_runs(spark, data_dir, settings)


def retest_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the unit's retest session number to each run."""
    return sessions.retest_sessions(
        inputs.load_sequenced_runs(spark, data_dir, settings), settings
    )


def retry_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the session and retry group to each run, producing the base table for both reports."""
    return sessions.retry_groups(
        inputs.load_sequenced_runs(spark, data_dir, settings), settings
    )


def classify_retry(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the retry groups classified as a true alarm, a false alarm or no alarm."""
    groups_df = inputs.load_classified_retry_groups(spark, data_dir, settings)
    return alarms.select_group_columns(groups_df, alarms.RETRY_KEYS)


def classify_retest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the alarm class of runs grouped by serial number, station and retest session."""
    groups_df = alarms.classify_retests(
        inputs.load_sequenced_runs(spark, data_dir, settings), settings
    )
    return alarms.select_group_columns(groups_df, alarms.RETEST_KEYS)


def alarm_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate groups, runs, time and reproduction rate by first failing item for both reports."""
    return reporting.alarm_summary(inputs.runs(spark, data_dir, settings), settings)


def retry_alarm_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how often an immediate retry reproduced the failure, per failing item."""
    return reporting.alarm_report(
        inputs.runs(spark, data_dir, settings), "retry", settings
    )


def retest_alarm_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how often the failure persisted throughout a retest session, per failing item."""
    return reporting.alarm_report(
        inputs.runs(spark, data_dir, settings), "retest", settings
    )


def ordered_retry_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the retry report sorted by station, then by descending reproduction rate."""
    return retry_alarm_report(spark, data_dir, settings).orderBy(
        *reporting.report_sort_order()
    )


def all_models_retry_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the retry report for every model that the factory builds."""
    return retry_alarm_report(spark, data_dir, replace(settings, model_count=None))


def alarm_reports_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the report job in a new work directory and read back its CSV output."""
    output_dir = new_work_folder(spark, "reports")
    reports.write_reports(spark, inputs.log_path(data_dir), output_dir, settings)
    return reports.read_reports(spark, output_dir, settings)


def analyst_reports_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export both analyst reports and return their rows, adding ``sort_rank`` to retry rows."""
    output_dir = new_work_folder(spark, "analyst-reports")
    settings = settings.with_day_range()
    reports_df = reports.export_analyst_reports(
        spark, inputs.log_path(data_dir), output_dir, settings
    )
    is_retry = col("report") == "retry"
    ranked_df = reporting.with_sort_rank(reports_df.filter(is_retry))
    return ranked_df.unionByName(reports_df.filter(~is_retry), allowMissingColumns=True)


def period_reports_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill both reports for every requested period and return the combined rows."""
    periods_df = read_table(spark, data_dir, "report_periods")
    output_dir = new_work_folder(spark, "backfill")
    return backfill_reports(
        spark, inputs.log_path(data_dir), periods_df, output_dir, settings
    )


def scheduled_reports_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish both reports every two weeks as the log grows and return all editions."""
    output_dir = new_work_folder(spark, "editions")
    dates = editions.edition_dates(settings)
    log_df, uploads_df = (
        read_table(spark, data_dir, name) for name in ("inspections", "late_uploads")
    )
    for day in dates:
        editions.publish_edition(
            log_df, uploads_df, output_dir, day, settings, is_final=day == dates[-1]
        )
    return editions.read_editions(spark, output_dir, settings)
