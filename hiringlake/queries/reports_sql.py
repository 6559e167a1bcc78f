"""DuckDB reference SQL for the report queries."""

from hiringlake.queries import inputs_sql as sql
from hiringlake.queries.ingest_sql import DAILY_RUNS
from hiringlake.queries.reports import DASHBOARD_ROLES, EXPORT_ROLES

_RECENCY_ROW_NUMBER = "row_number() OVER (ORDER BY run_date DESC, job_id, role, tech)"

_DASHBOARD_PANELS = """
SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY count(*) DESC, label)::INT AS position,
    label, count(*) AS gold_rows
FROM (SELECT 'technologies' AS panel, tech AS label FROM shown
    UNION ALL SELECT 'seniority', seniority FROM shown)
WHERE label IS NOT NULL GROUP BY panel, label
QUALIFY panel = 'seniority' OR position <= 10"""

TECH_COUNTS = f"""
WITH {sql.GOLD} SELECT tech, count(*) AS posts FROM gold WHERE tech IS NOT NULL GROUP BY tech"""

TOP_TECHNOLOGIES = f"""
SELECT row_number() OVER (ORDER BY posts DESC, tech)::INT AS position, tech, posts
FROM ({TECH_COUNTS}) QUALIFY position <= 10"""

DISTINCT_ROLES = (
    f"WITH {sql.GOLD} SELECT role FROM gold WHERE role IS NOT NULL GROUP BY role"
)

SENIORITY_DISTRIBUTION = f"""
WITH {sql.GOLD}
SELECT seniority, count(*) AS gold_rows, count(DISTINCT (run_date, job_id)) AS posts,
    count(*) / sum(count(*)) OVER () AS share
FROM gold WHERE seniority IS NOT NULL GROUP BY seniority"""

JOB_EXPLORER = f"""
WITH {sql.GOLD}
SELECT {_RECENCY_ROW_NUMBER}::INT AS position, run_date, company, location, role, tech, description
FROM gold QUALIFY position <= 50"""

FILTER_ROLES_IN = f"""
WITH {sql.GOLD} SELECT * FROM gold WHERE role IN ({sql.quote_literals(*DASHBOARD_ROLES)})"""

GOLD_BY_RECENCY = f"""
WITH {sql.GOLD}
SELECT {_RECENCY_ROW_NUMBER} AS position, * FROM gold WHERE role IN ({sql.quote_literals(*EXPORT_ROLES)})"""

DASHBOARD_FOR_ROLES = f"WITH shown AS ({FILTER_ROLES_IN}) {_DASHBOARD_PANELS}"

DASHBOARD_BY_POSTS = f"""
WITH {sql.DAILY_POSTS},
selected AS (FROM posts WHERE list_has_any(roles, [{sql.quote_literals(*DASHBOARD_ROLES)}])),
shown AS (SELECT unnest(tech_stack) AS tech, unnest([seniority]) AS seniority FROM selected)
SELECT * RENAME (gold_rows AS posts) FROM ({_DASHBOARD_PANELS})"""

HITS_TO_MARKET_REPORT = f"""
WITH {DAILY_RUNS}, {sql.silver("landed", per_date=True)}, {sql.GOLD_FROM_POSTS}, shown AS (FROM gold)
{_DASHBOARD_PANELS}"""
