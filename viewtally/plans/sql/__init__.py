"""DuckDB SQL stating what the table-level jobs return, used to test them.

Each ``<name>.sql`` file is one query over the project's tables registered as
views under their own names. ``@parsed_lines`` stands for the shared
parsing of ``view_lines`` in ``parsed_lines.sql``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def parsed_lines_sql() -> str:
    """The shared parsing of ``view_lines``, without its comment line."""
    return "\n".join(
        line for line in (HERE / "parsed_lines.sql").read_text().splitlines() if not line.startswith("--")
    )


def reference_sql(name: str) -> str:
    """The SQL of ``<name>.sql`` with the shared line parsing filled in."""
    return (HERE / f"{name}.sql").read_text().replace("@parsed_lines", parsed_lines_sql())


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "parsed_lines")
