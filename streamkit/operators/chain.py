"""Reusable, parameterised steps applied in the order a configuration lists them.

A configuration is JSON: ``[{"step": "filter_min", "params": {"min": 10}}, ...]``.
Each step is a plain DataFrame function looked up by name, so the chain is just
``df.transform(step, ...)`` repeated; the analyzer checks every step as it is added.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame

from .rows import filter_min, filter_threshold, map_prefix

STEPS: dict[str, Callable[..., DataFrame]] = {
    "filter_min": lambda df, col, min=0: filter_min(df, col, min),
    "map_prefix": lambda df, col, prefix="val": map_prefix(df, col, prefix),
    "filter_threshold": lambda df, col, limit: filter_threshold(df, col, limit),
}


def register_step(name: str, fn: Callable[..., DataFrame]) -> None:
    """Make a user step available to configurations: ``fn(df, col, **params)``."""
    STEPS[name] = fn


def parse_chain(config: str | list) -> list[tuple[str, dict]]:
    items = json.loads(config) if isinstance(config, str) else config
    out = []
    for item in items:
        name = item["step"]
        if name not in STEPS:
            raise ValueError(f"unknown step {name!r}")
        out.append((name, dict(item.get("params") or {})))
    return out


def apply_chain(df: DataFrame, config: str | list, col: str) -> DataFrame:
    """Apply the configured steps to ``col`` of ``df`` in order."""
    for name, params in parse_chain(config):
        df = df.transform(STEPS[name], col, **params)
    return df
