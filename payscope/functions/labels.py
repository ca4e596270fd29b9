"""Ranks and display names of experience levels and work settings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, translate, when

from payscope.functions.text import cleaned
from payscope.schemas import LEVELS, WORK_SETTINGS

# The report locale and its work mode labels.
REPORT_LOCALE = "fr"
MODE_LABELS = {"remote": "Télétravail", "in_person": "Présentiel", "hybrid": "Hybride"}


def look_up(key: Column, mapping: Mapping) -> Column:
    """Return the value mapped to `key`, or null. Intended for small mappings."""
    return coalesce(
        *[when(key == map_key, value) for map_key, value in mapping.items()]
    )


def level_rank(level: Column) -> Column:
    """Return the level's 1-based seniority rank; unknown and null levels share the last rank."""
    ranks = {name: rank for rank, name in enumerate(LEVELS, start=1)}
    return coalesce(look_up(level, ranks), lit(len(LEVELS) + 1))


def label_key(setting: Column) -> Column:
    """Normalize a work setting to its translation lookup key."""
    return translate(cleaned(setting), "-", "_")


def mode_label(setting: Column) -> Column:
    """Return the report label for an exact match on a known work setting, otherwise null."""
    labels = {
        name: MODE_LABELS[name.lower().replace("-", "_")] for name in WORK_SETTINGS
    }
    return look_up(setting, labels)
