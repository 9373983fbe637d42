"""What differs between installations, read from a TOML file. See `tidelake.example.toml`."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from pathlib import Path
from string import Template

from tidelake.ingest.pipes import PIPES, Pipe
from tidelake.plans.run import RETRIES, RETRY_DELAY_SECONDS
from tidelake.quality.checks import FRESHNESS_LIMIT
from tidelake.sources.schemas import RAW_SOURCES


class SettingsError(ValueError):
    """Raised when the settings file is unreadable or invalid."""


@dataclass(frozen=True)
class Settings:
    """Warehouse and landing area locations, and pipeline run options."""

    warehouse: str
    landing: str
    pipes: tuple[Pipe, ...] = PIPES
    uploading: str | None = None
    freshness_limit_minutes: float = FRESHNESS_LIMIT / timedelta(minutes=1)
    drop_invalid: bool = False
    test_changes_only: bool = True
    retries: int = RETRIES
    retry_delay_seconds: float = RETRY_DELAY_SECONDS
    spark: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str | Path) -> Settings:
        """Load a settings file, expanding `${NAME}` environment variables in string values."""
        try:
            config = _expand_env_vars(tomllib.loads(Path(path).read_text("utf-8")))
            if "pipes" in config:
                config["pipes"] = tuple(_build_pipe(**pipe) for pipe in config["pipes"])
            return cls(**config)
        except (OSError, TypeError, ValueError) as error:
            raise SettingsError(f"{path}: {error}") from error

    def pipe(self, name: str) -> Pipe:
        """Look up a configured pipe by name."""
        pipes_by_name = {pipe.name: pipe for pipe in self.pipes}
        if name not in pipes_by_name:
            raise SettingsError(
                f"there is no pipe {name}; choose from {', '.join(pipes_by_name)}"
            )
        return pipes_by_name[name]


def _build_pipe(
    name: str, prefix: str, source: str, keeps_file_stamps: bool = False
) -> Pipe:
    sources = {raw_source.name: raw_source for raw_source in RAW_SOURCES}
    if source not in sources:
        raise ValueError(
            f"pipe {name} cannot load {source}; choose from {', '.join(sources)}"
        )
    return Pipe(name, prefix.strip("/") + "/", sources[source], keeps_file_stamps)


def _expand_env_vars(value: object) -> object:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_expand_env_vars(item) for item in value]
    if not isinstance(value, str):
        return value
    try:
        return Template(value).substitute(os.environ)
    except KeyError as missing_var:
        raise ValueError(f"the environment variable {missing_var} is not set") from None
