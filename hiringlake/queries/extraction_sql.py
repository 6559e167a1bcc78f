"""DuckDB reference SQL for the extraction queries."""

from hiringlake.queries import inputs_sql as sql

FILTER_MIN_WORDS = f"""
SELECT id, file_name, text FROM bronze_posts WHERE len({sql.words("text")}) > 50"""

EXTRACT_COMPANY = f"""
SELECT *, {sql.HAS_KNOWN_COMPANY} AS named
FROM (SELECT id, file_name, {sql.COMPANY} AS company FROM bronze_posts)"""

CLASSIFY_WORK_MODE = (
    f"SELECT id, file_name, {sql.WORK_MODE} AS location FROM bronze_posts"
)

EXTRACT_ROLES = f"""
SELECT id, file_name, {sql.join_with_pipes("titles")} AS roles, len(titles)::INT AS role_count
FROM (SELECT *, {sql.ROLES} AS titles FROM bronze_posts)"""

CLASSIFY_SENIORITY = f"""
SELECT id, file_name, {sql.seniority("titles")} AS seniority
FROM (SELECT *, {sql.ROLES} AS titles FROM bronze_posts)"""

EXTRACT_SALARY = f"""
SELECT id, file_name, {sql.CURRENCY} AS currency, list_min({sql.PAY_AMOUNTS}) AS salary_min,
    list_max({sql.PAY_AMOUNTS}) AS salary_max
FROM bronze_posts"""

BUILD_ALIAS_MAP = sql.alias_map()

MATCH_TECH_ALIASES = f"""
SELECT id, file_name, alias, standard_name
FROM bronze_posts JOIN ({sql.matches("bronze_posts")}) USING (text)"""

DETECT_TECH_STACK = f"""
SELECT id, file_name, {sql.join_with_pipes("found.tech_stack")} AS tech_stack,
    len(found.tech_stack)::INT AS tech_count
FROM ({sql.with_tech_stack("bronze_posts")}) AS found"""

DETECT_TECH_TOKENS = f"""
WITH first_pass AS (SELECT * RENAME (tech_stack AS by_word) FROM ({sql.with_tech_stack("bronze_posts")})),
second_pass AS (
    SELECT * RENAME (tech_stack AS by_token) FROM ({sql.with_tech_stack("first_pass", by_token=True)}))
SELECT id, file_name, {sql.join_with_pipes("by_token")} AS tech_stack,
    {sql.join_with_pipes("[tech FOR tech IN by_token IF NOT list_contains(by_word, tech)]")} AS gained,
    {sql.join_with_pipes("[tech FOR tech IN by_word IF NOT list_contains(by_token, tech)]")} AS lost
FROM second_pass"""
