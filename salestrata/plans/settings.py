"""Input and output settings for the daily run, defined in code or in a TOML file."""

import posixpath
import tomllib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from importlib import resources
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from salestrata.functions.dates import DAY_FIRST_FORMAT, validate_date_format
from salestrata.operators.conform import (
    DAILY_PARTITIONING,
    MONTHLY_PARTITIONING,
    DATE_PARTITION_COLUMNS,
)
from salestrata.operators.merge import OnMissing, Versioning
from salestrata.schemas import NAMING_RULES
from salestrata.sources.landing import Landing
from salestrata.storage import files

LAYERS = ("bronze", "silver", "gold_customer", "gold_sales")
# An export is considered truncated if its row count drops by more than this fraction.
MAX_EXPORT_SHRINK = 0.2

_REQUIRED_TABLE_KEYS = {"location": str, "table": str, "partition_by": list}
_REQUIRED_KEYS = {"landing": {"folder": str, "pattern": str}} | dict.fromkeys(
    LAYERS, _REQUIRED_TABLE_KEYS
)
_OPTIONAL_TABLE_KEYS = {"max_shrink": float}
_OPTIONAL_KEYS = {
    "landing": {"infer_schema": bool, "multi_line": bool, "full_paths": bool},
    "bronze": _OPTIONAL_TABLE_KEYS,
    "silver": _OPTIONAL_TABLE_KEYS | {"date_format": str, "naming": str},
    "gold_customer": _OPTIONAL_TABLE_KEYS,
    "gold_sales": _OPTIONAL_TABLE_KEYS
    | {"tracked": list, "on_missing": str, "open_end": datetime},
}


class SettingsError(ValueError):
    """The settings are incomplete or inconsistent."""


@dataclass(frozen=True)
class TableSettings:
    """A layer's storage location, partition columns and optional catalog table name.

    A run fails if it would reduce the layer's row count by more than the fraction ``max_shrink``.
    The default is 0.2 for bronze and no limit for the other layers; 1.0 disables the check.
    """

    location: str
    partition_by: tuple[str, ...] = ()
    name: str | None = None
    max_shrink: float | None = None

    def __post_init__(self):
        if self.max_shrink is not None and not 0 <= self.max_shrink <= 1:
            raise SettingsError("max_shrink is a share from 0.0 to 1.0")


@dataclass(frozen=True)
class Settings:
    """Daily run configuration, excluding the run timestamp. ``tables`` has one entry per layer."""

    landing: Landing
    tables: dict[str, TableSettings]
    date_format: str = DAY_FIRST_FORMAT
    naming: str = "plain"
    versioning: Versioning = Versioning()
    on_missing: OnMissing = OnMissing.DROP

    def __post_init__(self):
        if set(self.tables) != set(LAYERS):
            raise SettingsError(f"tables must be given for exactly {', '.join(LAYERS)}")
        locations = {table.location.rstrip("/") for table in self.tables.values()}
        names = [table.name.lower() for table in self.tables.values() if table.name]
        if len(locations) < len(LAYERS) or len(set(names)) < len(names):
            raise SettingsError(
                "every layer needs a location and a table name of its own"
            )
        if any(
            name.count(".") not in (1, 2) or "" in name.split(".") for name in names
        ):
            raise SettingsError("a table name is schema.table or catalog.schema.table")
        for layer in ("bronze", "gold_customer"):
            if not DATE_PARTITION_COLUMNS.keys().isdisjoint(
                self.tables[layer].partition_by
            ):
                raise SettingsError(
                    f"{layer} has no typed order date to make folders from"
                )
        if self.naming not in NAMING_RULES:
            raise SettingsError(f"naming is one of {', '.join(NAMING_RULES)}")
        validate_date_format(self.date_format)

    def max_shrink(self, layer: str) -> float:
        """Return the maximum fraction by which a run may reduce the layer's row count."""
        configured = self.tables[layer].max_shrink
        return (
            configured
            if configured is not None
            else MAX_EXPORT_SHRINK if layer == "bronze" else 1.0
        )

    @classmethod
    def under(
        cls,
        root: str,
        landing: Landing,
        silver_partition_by: tuple[str, ...] = DAILY_PARTITIONING,
        max_export_shrink: float | None = None,
        **options,
    ) -> "Settings":
        """Build the default layout under ``root``. Gold sales is narrow, so it is partitioned by month."""
        tables = {
            "bronze": TableSettings(f"{root}/bronze", max_shrink=max_export_shrink),
            "silver": TableSettings(f"{root}/silver", silver_partition_by),
            "gold_customer": TableSettings(f"{root}/gold/customer"),
            "gold_sales": TableSettings(f"{root}/gold/sales", MONTHLY_PARTITIONING),
        }
        return cls(landing, tables, **options)


def example_settings() -> str:
    """Return the text of a complete, commented settings file."""
    return (
        resources.files(__package__)
        .joinpath("settings.toml")
        .read_text(encoding="utf-8")
    )


def _iter_validation_errors(config: dict) -> Iterator[str]:
    yield from (
        f"[{section}] is unknown" for section in config if section not in _REQUIRED_KEYS
    )
    for section, required in _REQUIRED_KEYS.items():
        entries = config.get(section)
        if not isinstance(entries, dict):
            yield f"[{section}] is missing"
            continue
        yield from (
            f"{section}.{key} is missing"
            for key in required
            if entries.get(key, "") == ""
        )
        allowed = required | _OPTIONAL_KEYS.get(section, {})
        for key, value in entries.items():
            if key not in allowed:
                yield f"{section}.{key} is unknown"
            elif not isinstance(value, allowed[key]):
                yield f"{section}.{key} must be of type {allowed[key].__name__}"


def parse_settings(text: str, base_dir: str) -> Settings:
    """Parse TOML settings, resolving relative paths against ``base_dir``.

    All missing, unknown and wrongly typed keys are reported in a single error.
    """

    def resolve_path(path: str) -> str:
        return path if urlparse(path).scheme else posixpath.join(base_dir, path)

    def parse_table_settings(entries: dict) -> TableSettings:
        return TableSettings(
            location=resolve_path(entries["location"]),
            partition_by=tuple(entries["partition_by"]),
            name=entries["table"],
            max_shrink=entries.get("max_shrink"),
        )

    try:
        config = tomllib.loads(text)
        if validation_errors := list(_iter_validation_errors(config)):
            raise SettingsError("; ".join(validation_errors))
        landing = config["landing"]
        sales = config["gold_sales"]
        return Settings(
            landing=Landing(**landing | {"folder": resolve_path(landing["folder"])}),
            tables={layer: parse_table_settings(config[layer]) for layer in LAYERS},
            date_format=config["silver"].get("date_format", DAY_FIRST_FORMAT),
            naming=config["silver"].get("naming", Settings.naming),
            versioning=Versioning(
                tracked=tuple(sales.get("tracked", Versioning.tracked)),
                open_end=sales.get("open_end", Versioning.open_end),
            ),
            on_missing=OnMissing(sales.get("on_missing", OnMissing.DROP)),
        )
    except ValueError as error:
        raise SettingsError(f"the settings are refused: {error}") from error


def load_settings(spark: SparkSession, path: str) -> Settings:
    """Load settings from a TOML file on any file system that Spark can access."""
    base_dir = posixpath.dirname(files.qualify_path(spark, path))
    return parse_settings(files.read_text(spark, path), base_dir)
