"""Collector settings: shared values with per-stage overrides."""

from __future__ import annotations

from collections.abc import Mapping
from configparser import ConfigParser
from dataclasses import dataclass, field, fields
from pkgutil import resolve_name
from typing import Any

from jobloom.functions.urls import DEFAULT_ORIGIN
from jobloom.operators.fetch import Fetcher
from jobloom.sources.topics import DEFAULT_SEGMENT_RECORDS

# Config file sections that apply to every stage; later sections take precedence.
SHARED_SECTIONS = ("default", "consumer")


@dataclass(frozen=True)
class Settings:
    """Settings for a single stage. Relative paths are resolved against ``home``.

    Topics are folders under ``topics``, each with ``partitions`` partitions, unless ``kafka`` holds
    client settings. If ``topic_dump`` is set, the stage reads that Parquet dump instead of its
    topic. Postings come from the ``posting_pages`` archive unless ``fetcher`` is set; result pages
    come from ``fetcher`` unless ``site_pages`` is set. ``pause_seconds`` is the crawl delay between
    page loads: by default 2-5 seconds on the web, and none on a stored site. With
    ``new_files_only``, publishing is incremental: it retains the topic and sends each file once.
    For ``reset``, ``max_records`` and ``idle_seconds``, see
    :class:`jobloom.streaming.runner.RunOptions`.
    """

    home: str
    searches: str = "searches"
    crawls: str = "crawls"
    result_pages: str = "result_pages"
    site_pages: str = ""
    posting_pages: str = "posting_pages"
    listing_files: str = "listing_files"
    jobs_table: str = "jobs"
    rejects: str = "rejects"
    fetch_log: str = "fetch_log"
    archive: str = "archive"
    change_log: str = "change_log"
    report_folder: str = "reports"
    reports: str = "posting_coverage_rollup jobs_integrity_audit"
    group_commits: str = "group_commits"
    messages: str = "messages"
    checkpoints: str = "checkpoints"
    topics: str = "topics"
    listing_topic: str = "listing_topic"
    work_topic: str = "work_topic"
    topic_dump: str = ""
    kafka: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 1
    segment_records: int = DEFAULT_SEGMENT_RECORDS
    origin: str = DEFAULT_ORIGIN
    fetcher: Fetcher | None = None
    pause_seconds: tuple[float, float] | None = None
    max_age_hours: int = 720
    new_files_only: bool = False
    reset: bool = False
    max_records: int | None = None
    idle_seconds: float | None = None

    def locate(self, path: str) -> str:
        is_absolute = path.startswith("/") or ":/" in path
        return path if is_absolute else f"{self.home.rstrip('/')}/{path}"


@dataclass(frozen=True)
class Config:
    """Shared values and per-stage overrides used to build :class:`Settings`."""

    shared: Mapping[str, Any]
    stages: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)

    def for_stage(self, stage: str, **overrides: Any) -> Settings:
        values = _merge_settings(self.shared, self.stages.get(stage, {}), overrides)
        if not values.get("home"):
            raise ValueError(
                "the setting home must name the folder that the collector works in"
            )
        return Settings(**values)

    @classmethod
    def from_file(cls, path: str) -> Config:
        """Read an INI file with a ``[default]`` section and optional per-stage sections."""
        parser = ConfigParser(interpolation=None)
        with open(path, encoding="utf-8") as file:
            parser.read_file(file)
        sections = {name: parse_settings(parser[name]) for name in parser.sections()}
        shared = _merge_settings(*(sections.pop(name, {}) for name in SHARED_SECTIONS))
        return cls(shared, sections)


def _merge_settings(*layers: Mapping[str, Any]) -> dict[str, Any]:
    values, kafka_settings = {}, {}
    for layer in layers:
        values.update(layer)
        kafka_settings.update(layer.get("kafka", {}))
    return {**values, "kafka": kafka_settings}


def parse_settings(raw_settings: Mapping[str, str]) -> dict[str, Any]:
    """Parse strings into typed :class:`Settings` values. Dotted keys are Kafka client settings."""
    parsers = {setting.name: _PARSERS.get(setting.type) for setting in fields(Settings)}
    values: dict[str, Any] = {"kafka": {}}
    for key, text in raw_settings.items():
        if "." in key:
            values["kafka"][key] = text
        elif parsers.get(key):
            values[key] = parsers[key](text)
        else:
            raise ValueError(f"unknown setting {key!r}")
    return values


def _parse_bool(text: str) -> bool:
    if text.lower() not in ConfigParser.BOOLEAN_STATES:
        raise ValueError(f"neither true nor false: {text!r}")
    return ConfigParser.BOOLEAN_STATES[text.lower()]


def _parse_range(text: str) -> tuple[float, float]:
    lower, _, upper = text.partition("-")
    return float(lower), float(upper or lower)


def _load_fetcher(dotted_name: str) -> Fetcher:
    resolved = resolve_name(dotted_name)
    return resolved() if isinstance(resolved, type) else resolved


_PARSERS = {
    "str": str,
    "bool": _parse_bool,
    "int": int,
    "int | None": int,
    "float | None": float,
    "tuple[float, float] | None": _parse_range,
    "Fetcher | None": _load_fetcher,
}
