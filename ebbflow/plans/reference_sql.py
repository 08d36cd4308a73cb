"""DuckDB reference SQL for jobs whose result can be stated exactly.

Each ``sql/<job>.sql`` computes the same rows as the job of that name over the
input tables registered as views under their table names.  The test suite
compares the two.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    root = resources.files("ebbflow.plans") / "sql"
    return sorted(p.name[: -len(".sql")] for p in root.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return (resources.files("ebbflow.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
