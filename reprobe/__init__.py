"""Spark jobs that analyse an inspection log to find which failures reproduce on a repeat test."""

from reprobe.settings import DEFAULTS, Settings, SettingsError

__all__ = ["DEFAULTS", "Settings", "SettingsError"]
