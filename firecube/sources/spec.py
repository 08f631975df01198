"""Job specs: where a build reads its sources and writes its tables.

A spec is a plain mapping (or JSON file).  Every field is checked before any
data is read: a missing field, an unknown format or a value of the wrong
type raises ``SpecError`` instead of falling back to a default.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

SOURCE_FORMATS = {"parquet", "csv", "bigquery", "jdbc", "table"}
SINK_FORMATS = {"parquet", "jdbc", "table"}
WRITE_MODES = {"overwrite", "append", "error", "errorifexists", "ignore"}
SOURCE_ROLES = ("fires", "weather", "states", "municipalities")


class SpecError(ValueError):
    """A job spec is incomplete or mistyped."""


def _require(mapping: dict, key: str, kind: type, where: str) -> Any:
    if key not in mapping:
        raise SpecError(f"{where}: missing field {key!r}")
    value = mapping[key]
    if not isinstance(value, kind) or (kind is not bool and isinstance(value, bool)):
        raise SpecError(f"{where}: field {key!r} must be {kind.__name__}, got {type(value).__name__}")
    return value


def _options(mapping: dict, where: str) -> dict[str, str]:
    opts = mapping.get("options", {})
    if not isinstance(opts, dict):
        raise SpecError(f"{where}: options must be a mapping")
    out = {}
    for k, v in opts.items():
        if not isinstance(k, str) or not isinstance(v, (str, int, float, bool)):
            raise SpecError(f"{where}: option {k!r} must map a name to a scalar")
        out[k] = str(v).lower() if isinstance(v, bool) else str(v)
    return out


@dataclass(frozen=True)
class SourceSpec:
    format: str
    location: str
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_dict(cls, d: Any, where: str) -> "SourceSpec":
        if not isinstance(d, dict):
            raise SpecError(f"{where}: must be a mapping")
        fmt = _require(d, "format", str, where).lower()
        if fmt not in SOURCE_FORMATS:
            raise SpecError(f"{where}: unknown source format {fmt!r}")
        return cls(fmt, _require(d, "location", str, where), _options(d, where))


@dataclass(frozen=True)
class SinkSpec:
    format: str
    location: str
    mode: str = "overwrite"
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_dict(cls, d: Any, where: str) -> "SinkSpec":
        if not isinstance(d, dict):
            raise SpecError(f"{where}: must be a mapping")
        fmt = _require(d, "format", str, where).lower()
        if fmt not in SINK_FORMATS:
            raise SpecError(f"{where}: unknown sink format {fmt!r}")
        mode = d.get("mode", "overwrite")
        if not isinstance(mode, str) or mode.lower() not in WRITE_MODES:
            raise SpecError(f"{where}: bad write mode {mode!r}")
        return cls(fmt, _require(d, "location", str, where), mode.lower(), _options(d, where))


@dataclass(frozen=True)
class BuildSpec:
    """Four sources in, one sink per warehouse table out."""

    sources: dict[str, SourceSpec]
    sinks: dict[str, SinkSpec]
    shuffle_partitions: int | None = None

    @classmethod
    def from_dict(cls, d: Any, tables: list[str]) -> "BuildSpec":
        if not isinstance(d, dict):
            raise SpecError("spec must be a mapping")
        src = _require(d, "sources", dict, "spec")
        sources = {}
        for role in SOURCE_ROLES:
            if role not in src:
                raise SpecError(f"spec.sources: missing source {role!r}")
            sources[role] = SourceSpec.from_dict(src[role], f"spec.sources.{role}")
        snk = _require(d, "sinks", dict, "spec")
        sinks = {}
        for table in tables:
            if table not in snk:
                raise SpecError(f"spec.sinks: missing sink for {table!r}")
            sinks[table] = SinkSpec.from_dict(snk[table], f"spec.sinks.{table}")
            if sinks[table].mode != "overwrite":
                raise SpecError(f"spec.sinks.{table}: a full build writes by overwrite only")
        parts = d.get("shuffle_partitions")
        if parts is not None and (not isinstance(parts, int) or isinstance(parts, bool) or parts <= 0):
            raise SpecError("spec.shuffle_partitions must be a positive integer")
        return cls(sources, sinks, parts)

    @classmethod
    def from_json(cls, path: str, tables: list[str]) -> "BuildSpec":
        with open(path, encoding="utf-8") as fh:
            return cls.from_dict(json.load(fh), tables)

    @classmethod
    def for_folders(cls, source_dir: str, target_dir: str, tables: list[str]) -> "BuildSpec":
        """Parquet sources named after their role in one folder, Parquet sinks in another."""
        names = {
            "fires": "fire_detections",
            "weather": "weather_readings",
            "states": "state_directory",
            "municipalities": "municipality_directory",
        }
        src = source_dir.rstrip("/")
        dst = target_dir.rstrip("/")
        return cls(
            {r: SourceSpec("parquet", f"{src}/{n}.parquet") for r, n in names.items()},
            {t: SinkSpec("parquet", f"{dst}/{t}") for t in tables},
        )
