"""DuckDB SQL that states what some jobs return, over the input tables registered as views.

Each file is named for what it computes; ``statement(name)`` loads one.
Tests run both the Spark job and the statement and compare the results.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The statement in ``name.sql``; a line ``-- uses: a, b`` puts statements a and b in front as CTEs."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return text
    parts = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    ctes = ",\n".join(f"{u} AS (\n{statement(u)}\n)" for u in parts)
    return f"WITH {ctes}\n" + "\n".join(text.splitlines()[1:])


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
