"""DuckDB SQL that states what a report returns, used to test the Spark jobs.

Each report has its own file in `sql/`, named after the report. `{views}`
expands to the shared cleaning, fact and measure CTEs in `base_views.sql`,
where `{statuses}` and `{channels}` become tables of the known spellings. The
SQL runs over views named after the six tables. Rates use integer arithmetic,
because DuckDB divides decimals in doubles and would round some exact ties the
wrong way.
"""

from __future__ import annotations

from pathlib import Path

from slotlens.functions.standardize import CHANNEL_SYNONYMS, STATUS_SYNONYMS

SQL_DIR = Path(__file__).with_name("sql")
SHARED = "base_views"


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _spellings(synonyms: dict[str, tuple[str, ...]]) -> str:
    rows = ", ".join(f"('{token}', '{name}')" for name, tokens in synonyms.items() for token in tokens)
    return f"SELECT * FROM (VALUES {rows}) AS spellings(token, name)"


def reference_sql(name: str) -> str:
    views = (_read(SHARED).replace("{statuses}", _spellings(STATUS_SYNONYMS))
             .replace("{channels}", _spellings(CHANNEL_SYNONYMS)))
    return _read(name).replace("{views}", views)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED)
