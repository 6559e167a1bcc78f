"""DuckDB reference SQL for the layer queries.

DuckDB cannot compute Spark's hash, so the silver queries omit ``comment_key``.
"""

from hiringlake.queries import inputs_sql as sql
from hiringlake.queries.layers import ERASED_AUTHORS
from hiringlake.queries.scans_sql import SCAN_BRONZE_FILES

_RECORD_COLUMNS = "run_date, created_at, id, text, author"
_EXTRACTED_COLUMNS = f"""company, location, {sql.join_with_pipes("roles")} AS roles, seniority,
    {sql.join_with_pipes("tech_stack")} AS tech_stack"""
_SELECT_SILVER = f"""
SELECT run_date, id, author, text, created_at, original_id, text_clean, {_EXTRACTED_COLUMNS} FROM posts"""

RUN_DATE_FROM_FILE = f"WITH {sql.RECORDS} SELECT id, file_name, run_date FROM records"

FILTER_TEXT_NOT_NULL = (
    f"WITH {sql.RECORDS} SELECT {_RECORD_COLUMNS} FROM records WHERE text IS NOT NULL"
)

DEDUP_BY_ID = f"WITH {sql.DISTINCT_POSTS} SELECT {_RECORD_COLUMNS} FROM by_id"

DEDUP_BY_TEXT = f"WITH {sql.DISTINCT_POSTS} SELECT {_RECORD_COLUMNS} FROM by_text"

DERIVE_SILVER_KEYS = f"""
SELECT *, id AS original_id, {sql.lower("text")} AS text_clean FROM ({FILTER_TEXT_NOT_NULL})"""

DISTINCT_RUN_DATES = f"WITH {sql.DISTINCT_POSTS} SELECT DISTINCT run_date FROM by_text"

ENRICH_POSTS = f"WITH {sql.DISTINCT_POSTS} SELECT id, {_EXTRACTED_COLUMNS} FROM posts"

PROJECT_GOLD = f"""
WITH {sql.DAILY_POSTS}
SELECT run_date, id AS job_id, company, location, seniority, text_clean AS description
FROM described"""

FLATTEN_ROLES_TECH = f"WITH {sql.GOLD} SELECT run_date, job_id, role, tech FROM gold"

SILVER_FOR_DATE = (
    f"WITH {sql.DAILY_POSTS} {_SELECT_SILVER} WHERE run_date = DATE '2026-01-03'"
)

SILVER_BACKFILL = f"WITH {sql.DISTINCT_POSTS} {_SELECT_SILVER}"

SILVER_DAILY_RUNS = f"WITH {sql.DAILY_POSTS} {_SELECT_SILVER}"

GOLD_BUILD = f"WITH {sql.GOLD} SELECT * FROM gold"

GOLD_CROSS_PAIRS = f"""
WITH {sql.DAILY_POSTS}
SELECT run_date, id AS job_id, role, unnest(if(len(tech_stack) > 0, tech_stack, [NULL])) AS tech,
    company, location, seniority
FROM (SELECT *, unnest(if(len(roles) > 0, list_distinct(roles), [NULL])) AS role FROM posts)"""

SILVER_MERGE_DELIVERY = f"""
WITH {sql.RECORDS},
delivered AS (FROM ({SCAN_BRONZE_FILES}) WHERE run_date IS NOT NULL),
together AS (
    SELECT {_RECORD_COLUMNS} FROM records WHERE run_date IS NOT NULL
    UNION ALL SELECT {_RECORD_COLUMNS} FROM delivered),
{sql.silver("together", per_date=True)}
SELECT run_date, id, author, text, created_at, {_EXTRACTED_COLUMNS},
    run_date IN (SELECT run_date FROM delivered) AS touched
FROM posts"""

RETAG_AFTER_DICTIONARY_CHANGE = f"""
WITH {sql.DAILY_POSTS},
retagged AS (SELECT run_date, id, text, tech_stack AS now FROM posts),
compared AS (
    SELECT * RENAME (tech_stack AS earlier)
    FROM ({sql.with_tech_stack("retagged", "(FROM tech_aliases WHERE is_verified)")}))
SELECT run_date, id, {sql.join_with_pipes("now")} AS tech_stack,
    {sql.join_with_pipes("[tech FOR tech IN now IF NOT list_contains(earlier, tech)]")} AS added,
    {sql.join_with_pipes("[tech FOR tech IN earlier IF NOT list_contains(now, tech)]")} AS removed
FROM compared WHERE now <> earlier"""


def _layer_row_counts_sql(records_table: str, replies_table: str) -> str:
    return f"""
WITH {sql.silver(f"(FROM {records_table} WHERE run_date IS NOT NULL)", per_date=True)}
SELECT 'bronze' AS layer, run_date, 1 AS n FROM {records_table}
UNION ALL SELECT 'silver', run_date, 1 FROM posts
UNION ALL SELECT 'gold', run_date, greatest(len(roles), len(tech_stack)) FROM posts
UNION ALL SELECT 'gold_pairs', run_date,
    greatest(list_unique(roles), 1) * greatest(len(tech_stack), 1) FROM posts
UNION ALL SELECT 'replies', NULL, 1 FROM {replies_table}"""


ERASE_ACCOUNTS = f"""
WITH {sql.RECORDS},
marked AS (SELECT *, (author IN ({sql.quote_literals(*ERASED_AUTHORS)})) IS TRUE AS is_theirs FROM records),
ids AS (SELECT id FROM marked WHERE is_theirs),
remaining AS (FROM marked ANTI JOIN ids USING (id) WHERE NOT is_theirs),
kept_replies AS (FROM model_replies ANTI JOIN ids ON id = post_id)
SELECT layer, run_date, sum(earlier)::BIGINT AS rows_before, sum(later)::BIGINT AS rows_after
FROM (
    SELECT layer, run_date, n AS earlier, 0 AS later
    FROM ({_layer_row_counts_sql("records", "model_replies")})
    UNION ALL SELECT layer, run_date, 0, n FROM ({_layer_row_counts_sql("remaining", "kept_replies")}))
GROUP BY ALL HAVING rows_before + rows_after > 0"""
