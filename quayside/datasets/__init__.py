"""Dataset specs shipped with the library, loaded from ``feeds.json``.

Each entry is a plain configuration of change ingest: file columns in file order, record key,
partition column, write mode, schema versions by header width, and optional dataset steps.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

from quayside.spec import DatasetSpec, load_specs

FEEDS_FILE = Path(__file__).with_name("feeds.json")
EXAMPLES_FILE = Path(__file__).with_name("examples.json")


@lru_cache(maxsize=1)
def feeds() -> dict[str, DatasetSpec]:
    return load_specs(FEEDS_FILE)


def feed(name: str) -> DatasetSpec:
    return feeds()[name]


@lru_cache(maxsize=1)
def examples() -> dict[str, DatasetSpec]:
    """Further feed shapes, declared for use with extract files (no source tables ship with them)."""
    return load_specs(EXAMPLES_FILE)
