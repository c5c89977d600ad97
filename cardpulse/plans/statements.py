"""Plain SQL statements of the reports, for checking the Spark plans.

Each ``sql/<name>.sql`` file states what one report returns as a single
SQL statement over the source tables (registered as views under their
names), written for DuckDB with the platform's default rules. A file may
name the statements it builds on in a ``-- uses: a, b`` line; they are
added as common table expressions. ``$as_of``, ``$start`` and ``$end`` are
filled from the configuration and range.
"""

from __future__ import annotations

import re
from importlib import resources
from string import Template

from cardpulse.config import DEFAULT_CONFIG, ReportConfig, ReportRange, resolve_range

_USES = re.compile(r"^\s*--\s*uses:\s*(.+)$", re.MULTILINE)


def _text(name: str) -> str:
    return resources.files("cardpulse.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    folder = resources.files("cardpulse.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def _dependencies(name: str, seen: list[str]) -> None:
    for match in _USES.finditer(_text(name)):
        for dep in (d.strip() for d in match.group(1).split(",")):
            if dep and dep not in seen:
                _dependencies(dep, seen)
                seen.append(dep)


def building_blocks(name: str) -> list[str]:
    """The statements that ``name`` builds on, directly or through others, in the order to state them."""
    found: list[str] = []
    _dependencies(name, found)
    return found


def _body(name: str) -> str:
    lines = [line for line in _text(name).splitlines() if not line.strip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def report_sql(name: str, config: ReportConfig = DEFAULT_CONFIG, rng: ReportRange | None = None) -> str:
    """The SQL statement of report ``name``, with its building blocks inlined."""
    rng = rng or resolve_range(config)
    deps = building_blocks(name)
    body = _body(name)
    if deps:
        ctes = ",\n".join(f"{dep} AS (\n{_body(dep)}\n)" for dep in deps)
        recursive = re.match(r"(?is)^with\s+recursive\s", body)
        plain = re.match(r"(?is)^with\s", body)
        if recursive:
            body = f"WITH RECURSIVE {ctes},\n{body[recursive.end():].lstrip()}"
        elif plain:
            body = f"WITH {ctes},\n{body[plain.end():].lstrip()}"
        else:
            body = f"WITH {ctes}\n{body}"
    return Template(body).safe_substitute(
        as_of=config.as_of.isoformat(), start=rng.start.isoformat(), end=rng.end.isoformat()
    )
