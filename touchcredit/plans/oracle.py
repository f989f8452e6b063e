"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<query>.sql`` file states one query's result over views named
like the tables (``site_events``, ``journey_snapshots``, ``model_shares``,
``sequence_shares``). Files may read the derived relations ``sessions``,
``user_paths`` and ``journeys`` (defined by their own files) and embed
another file's statement as a subquery through a marker such as
``(COALITIONS)``; :func:`oracle_queries`
expands them into self-contained statements. The tests run these in DuckDB
and compare with the Spark results.
"""

from __future__ import annotations

import re
from importlib import resources

# Derived relations, in dependency order.
_DERIVED = ("sessions", "user_paths", "journeys")
_SUBQUERIES = {
    "(JOURNEY_CREDIT)": "journey_credit",
    "(COALITIONS)": "coalitions",
    "(MARKOV_REMOVAL_EFFECTS)": "markov_removal_effects",
    "(MARKOV_CONVERTING_REMOVAL_EFFECTS)": "markov_converting_removal_effects",
    "(FIRST_CLICK)": "first_click",
    "(LAST_CLICK)": "last_click",
    "(LINEAR)": "linear",
    "(TIME_DECAY)": "time_decay",
    "(POSITION_BASED)": "position_based",
    "(MARKOV)": "markov",
    "(SHAPLEY)": "shapley",
    "(COMPARE_MODELS)": "compare_models",
    "(JOURNEY_KPIS)": "journey_kpis",
    "(CHANNEL_JOURNEY_STATS)": "channel_journey_stats",
    "(CHANNEL_POSITIONS)": "channel_positions",
    "(CHANNEL_FREQUENCY)": "channel_frequency",
    "(MAP_CHANNEL)": "map_channel",
    "(PURCHASE_JOURNEYS)": "purchase_journeys",
}
# Building blocks that state part of a query and are not queries themselves.
_PARTS = ("markov_converting_removal_effects",)


def _raw() -> dict[str, str]:
    folder = resources.files("touchcredit.plans") / "sql"
    return {
        item.name[: -len(".sql")]: item.read_text().strip().rstrip(";")
        for item in folder.iterdir()
        if item.name.endswith(".sql")
    }


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def _expand(name: str, raw: dict[str, str]) -> str:
    body = _strip_comments(raw[name])
    for marker, sub in _SUBQUERIES.items():
        if marker in body:
            body = body.replace(marker, "(" + _expand(sub, raw) + ")")
    needed = [d for d in _DERIVED if d != name and re.search(rf"\b(FROM|JOIN)\s+{d}\b", body)]
    if not needed:
        return body
    deepest = max(_DERIVED.index(d) for d in needed)
    chain = _DERIVED[: deepest + 1]
    ctes = ",\n".join(f"{d} AS (\n{_strip_comments(raw[d])}\n)" for d in chain)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def oracle_queries() -> dict[str, str]:
    raw = _raw()
    return {name: _expand(name, raw) for name in sorted(raw) if name not in _PARTS}
