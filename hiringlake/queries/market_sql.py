"""DuckDB reference SQL for the market queries."""

from hiringlake.queries import inputs_sql as sql
from hiringlake.queries.market import SKILLS

_MENTIONS = f"""
mentions AS (SELECT *, {sql.MONTH} AS month, unnest(tech_stack) AS tech FROM posts),
months AS (
    SELECT {sql.MONTH} AS month, any_value(year(run_date) * 12 + month(run_date)) AS month_no,
        count(*) AS total
    FROM posts GROUP BY 1)"""

TOP_TECH_PER_ROLE = f"""
WITH {sql.DAILY_POSTS},
titled AS (SELECT unnest(list_distinct(roles)) AS role, tech_stack FROM posts),
totals AS (SELECT role, count(*) AS total FROM titled GROUP BY role)
SELECT role, row_number() OVER (PARTITION BY role ORDER BY count(*) DESC, tech)::INT AS position,
    tech, count(*) AS posts, count(*) / total AS share
FROM (SELECT role, unnest(tech_stack) AS tech FROM titled) JOIN totals USING (role)
GROUP BY role, tech, total QUALIFY position <= 5"""

TECH_CATEGORY_DEMAND = f"""
WITH {sql.DAILY_POSTS}, {_MENTIONS},
found AS (
    SELECT DISTINCT {sql.MONTH} AS month, run_date, text, category, standard_name
    FROM described JOIN ({sql.matches("described")}) USING (text)),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY month, category, standard_name) AS uses FROM found)
SELECT month, category, count(DISTINCT (run_date, text)) AS posts,
    count(DISTINCT (run_date, text)) / total AS share,
    first(standard_name ORDER BY uses DESC, standard_name) AS top_tech
FROM counted JOIN months USING (month) GROUP BY month, category, total"""

MARKET_CUBE = f"""
WITH {sql.DAILY_POSTS}
SELECT coalesce(period, 'All') AS month, coalesce(mode, 'All') AS location,
    coalesce(level, 'All') AS seniority, count(*) AS posts,
    count(DISTINCT company) FILTER ({sql.HAS_KNOWN_COMPANY}) AS companies
FROM (SELECT {sql.MONTH} AS period, location AS mode, coalesce(seniority, 'None') AS level, company
    FROM described)
GROUP BY CUBE (period, mode, level) HAVING count(*) > 0"""

SALARY_BY_TECH_AND_LEVEL = f"""
WITH {sql.DAILY_POSTS}
SELECT tech, seniority, currency, count(*) AS posts, quantile_cont(pay, 0.25) AS p25,
    quantile_cont(pay, 0.5) AS p50, quantile_cont(pay, 0.75) AS p75
FROM (SELECT unnest(tech_stack) AS tech, seniority, {sql.CURRENCY} AS currency,
    list_avg({sql.PAY_AMOUNTS}) AS pay FROM posts)
WHERE currency IS NOT NULL GROUP BY ALL"""

TECH_TREND_MONTHLY = f"""
WITH {sql.DAILY_POSTS}, {_MENTIONS},
counts AS (SELECT month, tech, count(*) AS uses FROM mentions GROUP BY ALL),
grid AS (
    SELECT month, month_no, tech, coalesce(uses, 0) AS posts, coalesce(uses, 0) / total AS share
    FROM (SELECT *, unnest((SELECT list(DISTINCT tech) FROM counts)) AS tech FROM months)
    LEFT JOIN counts USING (month, tech))
SELECT grid.month, grid.tech, grid.posts, grid.share,
    rank() OVER (PARTITION BY grid.month ORDER BY grid.posts DESC)::INT AS month_rank,
    grid.share - earlier.share AS share_change
FROM grid LEFT JOIN grid AS earlier
    ON earlier.tech = grid.tech AND earlier.month_no = grid.month_no - 1"""

RISING_TECHNOLOGIES = f"""
WITH {sql.DAILY_POSTS}, {_MENTIONS},
periods AS (SELECT *, (max(month_no) OVER () - month_no) // 3 AS back FROM months),
moves AS (
    SELECT tech, count_if(back = 0) AS recent, count_if(back = 1) AS earlier,
        (SELECT sum(total) FROM periods WHERE back = 0) AS all_recent,
        (SELECT sum(total) FROM periods WHERE back = 1) AS all_earlier
    FROM mentions JOIN periods USING (month) GROUP BY tech),
gains AS (SELECT *, recent * all_earlier - earlier * all_recent AS gain FROM moves)
SELECT if(gain > 0, 'rising', 'falling') AS direction,
    row_number() OVER (PARTITION BY gain > 0 ORDER BY abs(gain) DESC, tech)::INT AS position,
    tech, earlier / all_earlier AS earlier_share, recent / all_recent AS recent_share
FROM gains WHERE gain <> 0 QUALIFY position <= 10"""

FORECAST_TECH_DEMAND = f"""
WITH points AS (SELECT *, (month || '-01')::DATE AS day FROM ({TECH_TREND_MONTHLY})),
numbered AS (SELECT *, date_diff('month', min(day) OVER (), day) AS x FROM points),
lines AS (
    SELECT tech, regr_slope(share, x) AS rise, regr_intercept(share, x) AS base, max(x) AS last_x,
        max(day) AS last_day
    FROM numbered GROUP BY tech HAVING count(*) > 1),
ahead AS (
    SELECT *, base + rise * (last_x + step) AS level
    FROM (SELECT *, unnest([1, 2, 3]) AS step FROM lines))
SELECT tech, strftime(last_day + to_months(step), '%Y-%m') AS month,
    if(abs(rise) <= 1e-12, 0, rise) AS slope,
    if(level <= 1e-12, 0, least(level, 1)) AS forecast_share
FROM ahead"""

TECH_COOCCURRENCE = f"""
WITH {sql.DAILY_POSTS}, {_MENTIONS},
counted AS (SELECT run_date, text, tech, count(*) OVER (PARTITION BY tech) AS uses FROM mentions)
SELECT a.tech AS tech_a, b.tech AS tech_b, count(*) AS posts, a.uses AS posts_a, b.uses AS posts_b,
    count(*) * (SELECT count(*) FROM described) / (a.uses * b.uses) AS lift
FROM counted AS a JOIN counted AS b USING (run_date, text)
WHERE a.tech < b.tech GROUP BY a.tech, b.tech, a.uses, b.uses"""

FREQUENT_TECH_STACKS = f"""
WITH RECURSIVE {sql.DISTINCT_POSTS},
items AS MATERIALIZED (SELECT md5(text) AS post, unnest(tech_stack) AS tech FROM posts),
sets AS (
    SELECT post, [tech] AS members FROM items
    UNION ALL
    SELECT post, list_append(members, tech) AS grown FROM sets JOIN items USING (post)
    WHERE tech > members[-1] AND len(members) < 5
    QUALIFY count(*) OVER (PARTITION BY grown) * 200
        >= greatest(1000, (SELECT count(*) FROM by_text)))
SELECT {sql.join_with_pipes("members")} AS stack, len(members)::INT AS techs, count(*) AS posts,
    count(*) / (SELECT count(*) FROM by_text) AS support
FROM sets WHERE len(members) > 1 GROUP BY members"""

MATCH_POSTS_TO_SKILLS = f"""
WITH {sql.DISTINCT_POSTS},
scored AS (
    SELECT id, run_date, company,
        len(list_intersect(tech_stack, [{sql.quote_literals(*SKILLS)}]))::INT AS shared,
        shared / list_unique(tech_stack || [{sql.quote_literals(*SKILLS)}]) AS score
    FROM posts)
SELECT row_number() OVER (ORDER BY score DESC, run_date DESC, id)::INT AS position, *
FROM scored WHERE shared > 0 QUALIFY position <= 100"""

# Exact counts used to validate the two approximate queries.

EXACT_COMPANIES_PER_TECH = f"""
WITH {sql.DAILY_POSTS}, {_MENTIONS}
SELECT tech, coalesce(month, 'All') AS period, count(*) AS posts,
    count(DISTINCT company) AS companies
FROM mentions WHERE {sql.HAS_KNOWN_COMPANY} GROUP BY tech, ROLLUP (month)"""

EXACT_ROLE_MENTIONS = f"""
WITH {sql.DAILY_POSTS}
SELECT role, count(*) AS mentions
FROM (SELECT unnest(roles) AS role FROM described) GROUP BY role"""
