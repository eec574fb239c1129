"""Query plans.  Reference SQL for a plan's reports sits beside it as ``<query>.sql``
(DuckDB dialect, tables as views under their own names); tests compare the
Spark result with it."""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql() -> dict[str, str]:
    """Every ``<query>.sql`` beside the plans, keyed by query name."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
