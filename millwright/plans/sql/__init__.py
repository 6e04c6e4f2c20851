"""DuckDB reference queries over the input tables, one for each job with exact results.

These queries use full-history windows and range joins, so they are only suitable for small datasets.
The tests validate the Spark jobs against them.
"""

import re
from pathlib import Path

from millwright.schemas import FEEDS

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*.sql")}


def load_query(name: str) -> str:
    """Load the named SQL file as a runnable query, including its dependencies."""
    return prepend_ctes(f"SELECT * FROM {name}")


def load_query_over_records(name: str) -> str:
    """Like ``load_query``, but derive the three feeds from the broker records."""
    feed_ctes = ",\n".join(
        f"{feed.table} AS (SELECT id AS {feed.id}, {', '.join(feed.schema.names[1:])} "
        f"FROM delivered_events WHERE topic = '{feed.topic}')"
        for feed in FEEDS
    )
    delivered_sql = load_query("delivered_events")
    return f"WITH delivered_events AS ({delivered_sql}),\n{feed_ctes}\nSELECT * FROM ({load_query(name)})"


def prepend_ctes(query: str) -> str:
    """Prepend a CTE for each SQL file the query references as a table, in dependency order."""
    cte_bodies: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in _SQL_FILES and name not in cte_bodies:
                body = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_ctes(body)
                cte_bodies[name] = body

    collect_ctes(query)
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in cte_bodies.items())
    return f"WITH {ctes}\n{query}"
