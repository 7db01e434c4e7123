"""Settings for the analysis scope and factory-specific conventions."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta


class SettingsError(ValueError):
    """Raised when a setting is missing, unknown or invalid."""


@dataclass(frozen=True)
class Settings:
    """Settings for one analysis. Datetimes are timezone-naive and interpreted as UTC.

    Attributes:
        factory: Site name, used only in the names of output reports.
        start_duration, end_duration: Inclusive window of run timestamps to analyse.
        start_date, end_date: Range of filing dates (``dt``, yyyyMMdd) to read. If unset, all
            rows are read, including those with a null filing date.
        model_count: Number of highest-volume models to analyse, or ``None`` for all models.
        final_test: Station whose runs measure production volume.
        retry_code: Error code that a tester emits to request a retry.
        third_failure_code: Error code of the third consecutive failure, which ejects the unit.
        min_stations: Minimum retry stations a unit must pass to count towards the typical route.
        retest_gap_seconds: A gap between a unit's runs must exceed this to count as a retest.
        interlocked_followers: Stations that share a step with the preceding station.
        training_days: Days of the window used to train rules and models; the rest is the holdout.
        skip_threshold: Reproduction rate an item must reach with confidence to skip its repeats.
        move_seconds, repair_seconds: Time costs of moving a unit to another jig and of repair.
        max_retries: Maximum number of repeats that a retry policy may use per failure.
        review_days: Lookback window, in days, of the weekly skip rule review.
        review_min_alarms: Minimum alarm count for a review to change an item's status.
        grant_percent: True alarm percentage at or above which an item is granted a skip rule.
        withdraw_percent: True alarm percentage below which the rule is withdrawn.
    """

    factory: str = "plant1"
    start_duration: datetime = datetime(2025, 7, 7, 7)
    end_duration: datetime = datetime(2025, 8, 9, 7)
    start_date: int | None = None
    end_date: int | None = None
    model_count: int | None = 5
    final_test: str = "TOP42"
    retry_code: str = "E034"
    third_failure_code: str = "E033"
    min_stations: int = 6
    retest_gap_seconds: int = 3600
    interlocked_followers: tuple[str, ...] = ("TOP31", "TOP51")
    training_days: int = 21
    skip_threshold: float = 0.7
    move_seconds: float = 20.0
    repair_seconds: float = 300.0
    max_retries: int = 4
    review_days: int = 14
    review_min_alarms: int = 5
    grant_percent: int = 80
    withdraw_percent: int = 70

    def __post_init__(self) -> None:
        if self.start_duration > self.end_duration:
            raise SettingsError("start_duration lies after end_duration")
        if (self.start_date is None) != (self.end_date is None):
            raise SettingsError("start_date and end_date must be given together")
        if self.start_date is not None and self.start_date > self.end_date:
            raise SettingsError("start_date lies after end_date")
        if self.model_count is not None and self.model_count < 1:
            raise SettingsError("model_count must be at least 1")
        for name in ("min_stations", "max_retries", "review_days", "review_min_alarms"):
            if getattr(self, name) < 1:
                raise SettingsError(f"{name} must be at least 1")
        for name in ("retest_gap_seconds", "move_seconds", "repair_seconds"):
            if getattr(self, name) < 0:
                raise SettingsError(f"{name} must not be negative")
        if not 0 <= self.skip_threshold <= 1:
            raise SettingsError("skip_threshold must lie between 0 and 1")
        if not 0 <= self.withdraw_percent <= self.grant_percent <= 100:
            raise SettingsError(
                "withdraw_percent and grant_percent must rise from 0 to 100"
            )

    @property
    def training_end(self) -> datetime:
        """The exclusive end of the training period for rules and models."""
        return self.start_duration + timedelta(days=self.training_days)

    def with_day_range(self, days_after: int = 1) -> Settings:
        """Return these settings with a filing date range, keeping any that is already set.

        The default range starts two days before the window and ends ``days_after`` days after it.
        """
        if self.start_date is not None:
            return self
        start = self.start_duration - timedelta(2)
        end = self.end_duration + timedelta(days_after)
        return replace(
            self, start_date=int(f"{start:%Y%m%d}"), end_date=int(f"{end:%Y%m%d}")
        )


DEFAULTS = Settings()
