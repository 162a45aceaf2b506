"""Column-name rules: normalised vendor names and sanitised ticker suffixes."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame


class NameCollision(ValueError):
    """Two different names map to the same normalised or sanitised name."""


def normalize_name(name: str) -> str:
    """Lower-case with every space made ``_``; idempotent."""
    return name.lower().replace(" ", "_")


def series_suffix(series_id: str) -> str:
    """Suffix of a macro series: lower case, every character outside a-z, 0-9 made ``_``."""
    return re.sub(r"[^a-z0-9]", "_", series_id.lower())


def ticker_suffix(ticker: str) -> str:
    """Suffix of a peer ticker: as :func:`series_suffix`, leading and trailing ``_`` dropped."""
    return series_suffix(ticker).strip("_")


def unique_mapping(names: Iterable[str], rule) -> dict[str, str]:
    """Map each name through ``rule``; raise :class:`NameCollision` on a clash."""
    out: dict[str, str] = {}
    seen: dict[str, str] = {}
    for name in names:
        new = rule(name)
        if new in seen and seen[new] != name:
            raise NameCollision(f"{seen[new]!r} and {name!r} both become {new!r}")
        seen[new] = name
        out[name] = new
    return out


def normalized_names(columns: Iterable[str]) -> list[tuple[int, str, str]]:
    """``(position, raw_name, name)`` for each column, refusing collisions."""
    cols = list(columns)
    mapping = unique_mapping(cols, normalize_name)
    return [(i + 1, c, mapping[c]) for i, c in enumerate(cols)]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalize_name`; raise on a collision."""
    mapping = unique_mapping(df.columns, normalize_name)
    return df.toDF(*[mapping[c] for c in df.columns])


def suffix_columns(df: DataFrame, suffix: str, keep: Iterable[str] = ("symbol", "date")) -> DataFrame:
    """Append ``_<suffix>`` to every column not in ``keep``."""
    keep = set(keep)
    return df.withColumnsRenamed({c: f"{c}_{suffix}" for c in df.columns if c not in keep})
