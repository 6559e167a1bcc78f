"""DuckDB reference SQL for the employer queries."""

from hiringlake.queries import inputs_sql as sql

COMPANY_COUNTS = f"""
WITH {sql.DISTINCT_POSTS}
SELECT company, count(*) AS posts, row_number() OVER (ORDER BY count(*) DESC, company) AS position
FROM described GROUP BY company"""

COMPANY_PROFILES = f"""
WITH {sql.DAILY_POSTS},
uses AS (
    SELECT company, tech, count(*) AS uses
    FROM (SELECT company, unnest(tech_stack) AS tech FROM posts) GROUP BY ALL),
stacks AS (SELECT company, list(tech ORDER BY uses DESC, tech)[:5] AS techs FROM uses GROUP BY ALL)
SELECT company, count(*) AS posts, min(run_date) AS first_date, max(run_date) AS last_date,
    count(DISTINCT author) AS authors, list_unique(flatten(list(roles)))::BIGINT AS titles,
    first(location ORDER BY run_date DESC, created_at DESC, id DESC) AS latest_location,
    {sql.join_with_pipes("techs")} AS top_techs
FROM posts LEFT JOIN stacks USING (company) WHERE {sql.HAS_KNOWN_COMPANY} GROUP BY company, techs"""

COMPANY_HIRING_STREAKS = f"""
WITH {sql.DAILY_POSTS},
active AS (
    SELECT company, date_trunc('month', run_date) AS day, count(*) AS size
    FROM described WHERE {sql.HAS_KNOWN_COMPANY} GROUP BY ALL),
marked AS (
    SELECT *, lag(day) OVER (PARTITION BY company ORDER BY day)
        IS DISTINCT FROM day - INTERVAL 1 MONTH AS opens
    FROM active),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY company ORDER BY day) AS streak FROM marked)
SELECT company, strftime(min(day), '%Y-%m') AS first_month,
    strftime(max(day), '%Y-%m') AS last_month, count(*)::INT AS months, sum(size)::BIGINT AS posts,
    max(day) = (SELECT max(day) FROM active) AS ongoing
FROM numbered GROUP BY company, streak"""

COMPANY_STACK_CHANGES = f"""
WITH {sql.DAILY_POSTS},
stacks AS (
    SELECT company, {sql.MONTH} AS month, flatten(list(tech_stack)) AS now
    FROM posts WHERE {sql.HAS_KNOWN_COMPANY} GROUP BY ALL),
compared AS (
    SELECT *, lag(month) OVER history AS previous_month, lag(now) OVER history AS earlier
    FROM stacks WINDOW history AS (PARTITION BY company ORDER BY month))
SELECT company, month, tech, previous_month,
    if(list_contains(now, tech), 'added', 'dropped') AS change
FROM (SELECT *, unnest(list_distinct(now || earlier)) AS tech FROM compared)
WHERE list_contains(now, tech) <> list_contains(earlier, tech)"""

EMPLOYER_GROUPS = f"""
WITH RECURSIVE {sql.DAILY_POSTS},
named AS MATERIALIZED (SELECT company, author FROM described WHERE {sql.HAS_KNOWN_COMPANY}),
signed AS (FROM (SELECT DISTINCT * FROM named) QUALIFY count(*) OVER (PARTITION BY author) <= 20),
links AS MATERIALIZED (
    SELECT DISTINCT a.company AS near, b.company AS far
    FROM signed AS a JOIN signed AS b USING (author)),
reach AS (
    SELECT DISTINCT company, company AS reached FROM named
    UNION SELECT company, far FROM reach JOIN links ON near = reached),
members AS (SELECT company, min(reached) AS group_name FROM reach GROUP BY company)
SELECT company, group_name, count(*) OVER (PARTITION BY group_name) AS group_companies,
    (sum(count(*)) OVER (PARTITION BY group_name))::BIGINT AS group_posts
FROM named JOIN members USING (company) GROUP BY company, group_name"""
