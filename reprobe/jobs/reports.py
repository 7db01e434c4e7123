"""Build the retry and retest reports from the raw log and write them as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reprobe.operators import alarms, reporting
from reprobe.operators.cleaning import clean_inspections
from reprobe.settings import Settings
from reprobe.sources.report_csv import (
    csv_name,
    read_csv,
    write_csv_file,
    write_csv_folder,
)
from reprobe.sources.tables import read_log
from reprobe.sources.workspace import materialize

# Placeholder for a null failing item or station name in the analyst reports.
UNNAMED_ITEM = "0"


def _summarize_log(spark: SparkSession, log_path: str, settings: Settings) -> DataFrame:
    raw_df = read_log(spark, log_path, settings.start_date, settings.end_date)
    return reporting.alarm_summary(clean_inspections(raw_df, settings), settings)


def _report_name(report: str, settings: Settings, time_format: str) -> str:
    window = (settings.start_duration, settings.end_duration)
    return csv_name(
        report, settings.factory, *(bound.strftime(time_format) for bound in window)
    )


def report_folder(base: str, report: str, settings: Settings) -> str:
    """Where a report is written: ``output/retry_plant1_2025-07-07_2025-08-09.csv``, say."""
    return f"{base}/output/{_report_name(report, settings, '%Y-%m-%d')}"


def analyst_file_name(report: str, settings: Settings) -> str:
    """Return the export file name, with the window bounds at second precision."""
    return _report_name(report, settings, "%Y-%m-%dT%H%M%S")


def write_reports(
    spark: SparkSession, log_path: str, base: str, settings: Settings
) -> None:
    """Analyse the log once and write both reports as CSV folders, overwriting existing output."""
    reports_df = reporting.join_passing_metrics(
        _summarize_log(spark, log_path, settings)
    )
    for report in alarms.REPORTS:
        report_df = reporting.select_report(reports_df, report)
        write_csv_folder(report_df, report_folder(base, report, settings))


def read_reports(spark: SparkSession, base: str, settings: Settings) -> DataFrame:
    """Read and union the outputs of :func:`write_reports`, labelled by a ``report`` column."""
    retry_df, retest_df = (
        read_csv(
            spark, report_folder(base, report, settings), reporting.REPORT_SCHEMA
        ).select(lit(report).alias("report"), "*")
        for report in alarms.REPORTS
    )
    return retry_df.unionByName(retest_df)


def export_analyst_reports(
    spark: SparkSession, log_path: str, folder: str, settings: Settings
) -> DataFrame:
    """Export each report as a single CSV file for spreadsheets, sorting the retry report.

    Unlike :func:`write_reports`, this keeps failures with a null failing item. Returns the rows of
    both files with their ``report`` column.
    """
    summary_df = _summarize_log(spark, log_path, settings)
    filled_df = summary_df.fillna(UNNAMED_ITEM, subset=["first_failitem", "test_name"])
    reports_df = materialize(reporting.join_passing_metrics(filled_df))
    exports = {
        "retry": reporting.select_report(reports_df, "retry").orderBy(
            *reporting.report_sort_order()
        ),
        "retest": reporting.select_report(reports_df, "retest"),
    }
    for report, report_df in exports.items():
        write_csv_file(report_df, folder, analyst_file_name(report, settings))
    return reports_df
