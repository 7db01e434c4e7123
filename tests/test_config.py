"""Tests for loading settings from config files, environment variables and CLI flags."""

from datetime import datetime
from pathlib import Path

import pytest

from reprobe import DEFAULTS, SettingsError
from reprobe.config import load_config

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "config.example.toml"


def test_example_config_matches_defaults():
    config = load_config(EXAMPLE_CONFIG_PATH, {})
    assert config.settings == DEFAULTS
    assert config.spark["spark.sql.session.timeZone"] == "UTC"


def test_precedence_is_flags_then_env_vars_then_file():
    env_vars = {
        "REPROBE_FACTORY": "plant2",
        "REPROBE_MODEL_COUNT": "3",
        "REPROBE_INPUT": "in",
    }
    config = load_config(
        EXAMPLE_CONFIG_PATH,
        env_vars,
        {"model_count": "all", "interlocked_followers": "A,B"},
    )
    assert (config.settings.factory, config.settings.model_count) == ("plant2", None)
    assert config.settings.interlocked_followers == ("A", "B")
    assert (config.input, config.output) == ("in", "results")


def test_env_var_overrides_spark_settings():
    env_vars = {"REPROBE_SPARK": "spark.sql.session.timeZone=CET a='b=c d'"}
    spark_conf = load_config(EXAMPLE_CONFIG_PATH, env_vars).spark
    assert (spark_conf["spark.sql.session.timeZone"], spark_conf["a"]) == (
        "CET",
        "b=c d",
    )


def test_loads_yaml_config(tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "job.yml"
    path.write_text(
        "analysis: {factory: f, start_duration: 2025-07-07 09:00:00+02:00,"
        " end_duration: '2025-07-08 07:00:00'}\n"
        "paths: {input: a, output: b}\n"
        "spark: {spark: {executor: {cores: 2}}}\n"
    )
    config = load_config(path, {})
    assert config.settings.start_duration == datetime(2025, 7, 7, 7)
    assert config.spark == {"spark.executor.cores": 2}


@pytest.mark.parametrize(
    ("name", "value", "complaint"),
    [
        ("MODEL_COUNT", "five", "whole number"),
        ("MODEL_COUNT", "0", "at least 1"),
        ("START_DURATION", "yesterday", "start_duration"),
        ("START_DURATION", "2026-01-01 00:00:00", "lies after"),
        ("START_DATE", "20250705", "together"),
        ("END_DATE", "20250231", "end_date"),
        ("SKIP_THRESHOLD", "1.5", "between 0 and 1"),
        ("REPAIR_SECONDS", "NaN", "expected a number"),
        ("MAX_RETRIES", "0", "at least 1"),
        ("WITHDRAW_PERCENT", "90", "must rise"),
        ("SPARK", "spark.executor.cores", "name=value"),
        ("FACTORY", "", "expected text"),
        ("MODELCOUNT", "3", "not a known setting"),
    ],
)
def test_rejects_invalid_values(name, value, complaint):
    with pytest.raises(SettingsError, match=complaint):
        load_config(EXAMPLE_CONFIG_PATH, {f"REPROBE_{name}": value})


def test_missing_and_unknown_settings_are_reported_together(tmp_path):
    path = tmp_path / "job.toml"
    path.write_text('[analysis]\nfactroy = "plant1"\n')
    with pytest.raises(
        SettingsError, match="factory is missing.*factroy is not a known setting"
    ):
        load_config(path, {})


def test_unreadable_file_raises_settings_error(tmp_path):
    with pytest.raises(SettingsError, match="cannot read"):
        load_config(tmp_path / "absent.toml", {})
