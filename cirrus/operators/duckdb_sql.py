"""DuckDB statements that state what several analyses return.

Each ``sql/<name>.sql`` file computes one analysis directly in SQL over views
named like the stored tables; tests run both engines and compare results.
The SQL works in integer hundredths wherever the analysis rounds, so its
rounding is exact too.
"""

from __future__ import annotations

from pathlib import Path

from cirrus.functions.timeutil import DEFAULT_AS_OF, to_datetime

SQL_DIR = Path(__file__).with_name("sql")


def duckdb_sql(name: str, as_of=DEFAULT_AS_OF) -> str:
    """The statement for analysis ``name`` at ``as_of``.

    ``{observation_messages}``, ``{forecast_messages}`` and
    ``{weather_responses}`` stand for the shared common table expressions in
    ``sql/_<name>.sql``; ``{query:<name>}`` stands for another statement,
    used as a subquery.
    """
    return expand((SQL_DIR / f"{name}.sql").read_text(), as_of)


def expand(text: str, as_of=DEFAULT_AS_OF) -> str:
    """Fill the fragment, subquery and ``{as_of}`` placeholders of a statement."""
    for part in SQL_DIR.glob("*.sql"):
        if part.stem.startswith("_"):
            text = text.replace("{" + part.stem[1:] + "}", part.read_text())
        elif "{query:" + part.stem + "}" in text:
            text = text.replace("{query:" + part.stem + "}", duckdb_sql(part.stem, as_of))
    return text.replace("{as_of}", to_datetime(as_of).strftime("%Y-%m-%d %H:%M:%S"))
