"""Job configuration: a TOML or YAML file, overridden by environment variables.

The file has three sections. ``[analysis]`` holds the fields of :class:`Settings`, ``[paths]``
holds ``input`` and ``output``, and ``[spark]`` is passed to the Spark session unchanged.
Override entries in the first two with variables such as ``REPROBE_MODEL_COUNT``, and Spark
options with ``REPROBE_SPARK="spark.executor.memory=8g spark.executor.cores=4"``.
"""

from __future__ import annotations

import re
import shlex
import tomllib
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

from reprobe.settings import DEFAULTS, Settings, SettingsError

ENV_PREFIX = "REPROBE_"
_SPARK_ENV_VAR = f"{ENV_PREFIX}SPARK"


@dataclass(frozen=True)
class JobConfig:
    """Analysis settings, input and output paths, and Spark options for a job."""

    settings: Settings
    input: str
    output: str
    spark: Mapping[str, Any] = field(default_factory=dict)


def _parse_str(value: Any) -> str:
    if not isinstance(value, str) or not value:
        raise ValueError("expected text")
    return value


def _parse_int(value: Any) -> int:
    if not re.fullmatch(r"-?[0-9]+", str(value)):
        raise ValueError("expected a whole number")
    return int(value)


def _parse_float(value: Any) -> float:
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", str(value)):
        raise ValueError("expected a number")
    return float(value)


def _parse_model_count(value: Any) -> int | None:
    return None if value == "all" else _parse_int(value)


def _parse_date_key(value: Any) -> int:
    if not re.fullmatch(r"[0-9]{8}", str(value)):
        raise ValueError("expected a day as yyyyMMdd")
    datetime.strptime(str(value), "%Y%m%d")
    return int(value)


def _parse_datetime(value: Any) -> datetime:
    if not isinstance(value, datetime):
        return datetime.strptime(_parse_str(value), "%Y-%m-%d %H:%M:%S")
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def _parse_codes(value: Any) -> tuple[str, ...]:
    if isinstance(value, str):
        value = value.replace(",", " ").split()
    if not isinstance(value, list):
        raise ValueError("expected a list of station codes")
    return tuple(_parse_str(code) for code in value)


_ANALYSIS_FIELDS = {
    "factory": _parse_str,
    "start_duration": _parse_datetime,
    "end_duration": _parse_datetime,
    "start_date": _parse_date_key,
    "end_date": _parse_date_key,
    "model_count": _parse_model_count,
    "final_test": _parse_str,
    "retry_code": _parse_str,
    "third_failure_code": _parse_str,
    "min_stations": _parse_int,
    "retest_gap_seconds": _parse_int,
    "interlocked_followers": _parse_codes,
    "training_days": _parse_int,
    "skip_threshold": _parse_float,
    "move_seconds": _parse_float,
    "repair_seconds": _parse_float,
    "max_retries": _parse_int,
    "review_days": _parse_int,
    "review_min_alarms": _parse_int,
    "grant_percent": _parse_int,
    "withdraw_percent": _parse_int,
}
_PATH_FIELDS = {"input": _parse_str, "output": _parse_str}
_REQUIRED_ANALYSIS_FIELDS = ("factory", "start_duration", "end_duration")

FIELD_NAMES = (*_ANALYSIS_FIELDS, *_PATH_FIELDS)


def _parse_fields(
    values: Mapping[str, Any], parsers: Mapping[str, Callable], required: Iterable[str]
) -> dict[str, Any]:
    """Parse each value with its field's parser and report all validation errors together."""
    errors = [f"{name} is missing" for name in required if name not in values]
    parsed = {}
    for name, value in values.items():
        if name not in parsers:
            errors.append(f"{name} is not a known setting")
            continue
        try:
            parsed[name] = parsers[name](value)
        except ValueError as error:
            errors.append(f"{name} = {value!r}: {error}")
    if errors:
        raise SettingsError("; ".join(errors))
    return parsed


def parse_settings(
    values: Mapping[str, Any], required: Iterable[str] = (), base: Settings = DEFAULTS
) -> Settings:
    """Build settings from strings or typed values, using ``base`` for omitted fields."""
    return replace(base, **_parse_fields(values, _ANALYSIS_FIELDS, required))


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            "YAML files need the PyYAML package; TOML files need none"
        ) from error
    try:
        return yaml.safe_load(text) or {}
    except yaml.YAMLError as error:
        raise ValueError(error) from error


def _read_sections(path: Path) -> dict[str, dict]:
    parse = _parse_yaml if path.suffix in (".yml", ".yaml") else tomllib.loads
    try:
        sections = parse(path.read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise SettingsError(f"cannot read {path}: {error}") from error
    if not isinstance(sections, dict) or not all(
        name in ("analysis", "paths", "spark") and isinstance(section, dict)
        for name, section in sections.items()
    ):
        raise SettingsError(
            f"{path} may only hold the sections analysis, paths and spark"
        )
    return sections


def _flatten_keys(section: Mapping[str, Any], prefix: str = "") -> dict[str, Any]:
    """Flatten the nested dicts TOML creates for unquoted keys such as ``spark.executor.memory``."""
    flattened = {}
    for name, value in section.items():
        is_nested = isinstance(value, dict)
        flattened |= (
            _flatten_keys(value, f"{prefix}{name}.")
            if is_nested
            else {prefix + name: value}
        )
    return flattened


def _read_env_vars(env: Mapping[str, str]) -> dict[str, str]:
    env_to_field = {ENV_PREFIX + name.upper(): name for name in (*FIELD_NAMES, "spark")}
    unknown_vars = [
        name for name in env if name.startswith(ENV_PREFIX) and name not in env_to_field
    ]
    if unknown_vars:
        raise SettingsError(
            "; ".join(f"{name} is not a known setting" for name in unknown_vars)
        )
    return {
        env_to_field[name]: value for name, value in env.items() if name in env_to_field
    }


def _parse_spark_options(text: str) -> dict[str, str]:
    try:
        return dict(entry.split("=", 1) for entry in shlex.split(text))
    except ValueError as error:
        raise SettingsError(
            f"{_SPARK_ENV_VAR} must list entries as name=value"
        ) from error


def load_config(
    path: str | Path | None,
    env: Mapping[str, str],
    overrides: Mapping[str, Any] | None = None,
) -> JobConfig:
    """Load the job configuration. Precedence is ``overrides``, then ``env``, then the file.

    Raises:
        SettingsError: if a setting is missing, unknown or of the wrong type.
    """
    sections = _read_sections(Path(path)) if path else {}
    all_overrides = _read_env_vars(env) | dict(overrides or {})

    def resolve_section(name: str, parsers: Mapping[str, Callable]) -> dict[str, Any]:
        return sections.get(name, {}) | {
            key: all_overrides[key] for key in parsers if key in all_overrides
        }

    return JobConfig(
        settings=parse_settings(
            resolve_section("analysis", _ANALYSIS_FIELDS), _REQUIRED_ANALYSIS_FIELDS
        ),
        spark=_flatten_keys(sections.get("spark", {}))
        | _parse_spark_options(all_overrides.get("spark", "")),
        **_parse_fields(
            resolve_section("paths", _PATH_FIELDS), _PATH_FIELDS, required=_PATH_FIELDS
        ),
    )
