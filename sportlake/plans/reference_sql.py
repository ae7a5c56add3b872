"""Reference SQL (DuckDB dialect) over the landed feed tables.

These statements say, in plain SQL, what the Spark jobs must return; the test
suite runs them in DuckDB over the same Parquet tables (registered as views
under their table names) and compares. They are tests of the jobs, not part
of how the jobs run.

The typing rules are generated from the loaders' field specs, so the SQL and
the jobs share one description of every feed. DuckDB differences handled here:
``trim`` is given the space character explicitly (its default also strips
other whitespace), ``replace`` replaces every match, and date and timestamp
text is checked by a full-match pattern before parsing.
"""

from __future__ import annotations

from sportlake.operators.normalize import SPECS
from sportlake.sources.feeds import FEED_TABLES

INT_PATTERN = "^([+-]?[0-9]+)(?:[.][0-9]*)?$"
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TS_PATTERN = "^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})?$"


def sql_text(x: str) -> str:
    return f"trim({x}, ' ')"


def sql_int(x: str, typ: str = "BIGINT") -> str:
    return f"TRY_CAST(NULLIF(regexp_extract(trim({x}, ' '), '{INT_PATTERN}', 1), '') AS {typ})"


def sql_number(x: str) -> str:
    return (f"CASE WHEN trim({x}, ' ') <> '' THEN "
            f"TRY_CAST(trim(replace(trim({x}, ' '), '%', ''), ' ') AS DOUBLE) END")


def sql_date(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{DATE_PATTERN}') THEN TRY_CAST({x} AS DATE) END"


def sql_timestamp(x: str) -> str:
    base = f"regexp_extract({x}, '{TS_PATTERN}', 1)"
    off = f"regexp_extract({x}, '{TS_PATTERN}', 2)"
    minutes = (f"(CASE WHEN {off} IN ('', 'Z') THEN 0 ELSE (CASE WHEN left({off}, 1) = '-' THEN -1 ELSE 1 END)"
               f" * (CAST(substr({off}, 2, 2) AS INTEGER) * 60 + CAST(substr({off}, 5, 2) AS INTEGER)) END)")
    return (f"CASE WHEN regexp_matches({x}, '{TS_PATTERN}') THEN "
            f"try_strptime({base}, '%Y-%m-%dT%H:%M:%S') - to_minutes({minutes}) END")


def sql_flag(x: str) -> str:
    return f"coalesce(trim({x}, ' ') = 'yes', false)"


_KIND = {
    "text": sql_text,
    "long": lambda x: sql_int(x, "BIGINT"),
    "int": lambda x: sql_int(x, "INTEGER"),
    "number": sql_number,
    "date": sql_date,
    "timestamp": sql_timestamp,
    "flag": sql_flag,
}


def typed_sql(feed: str, dedup: bool | None = None, keys: bool = True, source: str | None = None) -> str:
    """SELECT typing one feed table (or ``source``) as its loader does, without ``ingested_at``."""
    spec = SPECS[feed]
    cols = ", ".join(f"{_KIND[kind](r)} AS {col}" for r, col, kind in spec.fields)
    distinct = spec.dedup if dedup is None else dedup
    inner = f"SELECT {'DISTINCT ' if distinct else ''}{cols}, source_file FROM {source or FEED_TABLES[feed]}"
    if keys and spec.keys:
        cond = " AND ".join(f"{k} IS NOT NULL" for k in spec.keys)
        return f"SELECT * FROM ({inner}) WHERE {cond}"
    return inner


def typed_columns(feed: str) -> list[str]:
    return [col for _, col, _ in SPECS[feed].fields] + ["source_file"]


def latest_matches_sql() -> str:
    """One typed match record per event_id: greatest source_file, then greatest row."""
    cols = [c for c in typed_columns("matches") if c != "source_file"]
    order = ", ".join(["source_file DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in cols])
    return (f"SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {order}) AS rn_ "
            f"FROM ({typed_sql('matches')})) WHERE rn_ = 1")


def season_of_file_sql(x: str) -> str:
    """First whole-token yyyy-yyyy in the base name (RE2 has no look-around)."""
    return (f"NULLIF(regexp_extract(regexp_extract({x}, '[^/]*$', 0), "
            f"'(?:^|[^0-9])([0-9]{{4}}-[0-9]{{4}})(?:[^0-9]|$)', 1), '')")


FINISHED_SQL = "match_status IN ('Match Finished', 'FT') AND home_score IS NOT NULL AND away_score IS NOT NULL"

# Common table expressions most reports start from.
TYPED_CTES = (
    f"tm AS ({typed_sql('matches')}), "
    f"tl AS ({typed_sql('timeline')}), "
    f"ts AS ({typed_sql('stats')}), "
    f"lm AS ({latest_matches_sql()})"
)


def once_per_sql(source: str, key: str, feed: str, *columns: str) -> str:
    """One row per ``key`` from ``source``: greatest source_file, then greatest row, or greatest ``columns`` where named."""
    cols = columns or [c for c in typed_columns(feed) if c != "source_file"]
    order = ", ".join(["source_file DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in cols])
    return (f"SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn_ "
            f"FROM ({source}) WHERE {key} IS NOT NULL) WHERE rn_ = 1")


# Counted matches: the current record of each finished match, with its season.
COUNTED_CTE = f"cm AS (SELECT *, {season_of_file_sql('source_file')} AS season FROM lm WHERE {FINISHED_SQL})"
