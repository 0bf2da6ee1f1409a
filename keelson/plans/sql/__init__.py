"""Reference SQL (DuckDB dialect) stating what each exact job returns.

Each ``<name>.sql`` runs over the raw tables registered as views under
their own names; the test suite compares the Spark job with it.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql")) as fh:
        return fh.read()


def available():
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
