"""DuckDB reference SQL for the audit queries."""

from hiringlake.queries import inputs_sql as sql
from hiringlake.queries.ingest_sql import DAILY_RUNS

VALIDATE_BRONZE_RECORDS = f"""
WITH {sql.RECORDS},
checked AS (
    SELECT file_name, run_date, coalesce(id, '') = '' AS lacks_id, text IS NULL AS lacks_text,
        coalesce(len({sql.words("text")}) <= 50, false) AS is_short,
        created_at IS DISTINCT FROM strftime(TRY_CAST(created_at AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S')
            AS is_mistimed
    FROM records)
SELECT file_name, run_date, count(*) AS records, count(*) FILTER (lacks_id) AS no_id,
    count(*) FILTER (lacks_text) AS no_text, count(*) FILTER (is_short) AS short_text,
    count(*) FILTER (is_mistimed) AS bad_time,
    count(*) FILTER (NOT (lacks_id OR lacks_text OR is_short OR is_mistimed)) AS valid
FROM checked GROUP BY ALL"""

INGEST_FUNNEL = f"""
WITH {sql.JOB_POSTS},
judged AS (
    SELECT story_id, CASE WHEN thread_id IS NULL THEN 1
        WHEN parent_id IS DISTINCT FROM story_id THEN 2 WHEN body IS NULL THEN 3
        WHEN len({sql.words("text")}) <= 50 THEN 4 ELSE 5 END AS stage
    FROM cleaned LEFT JOIN threads ON story_id::VARCHAR = thread_id)
SELECT story_id, count(*) AS hits, count(*) FILTER (stage = 1) AS other_story,
    count(*) FILTER (stage = 2) AS not_top_level, count(*) FILTER (stage = 3) AS no_body,
    count(*) FILTER (stage = 4) AS too_short, count(*) FILTER (stage = 5) AS kept
FROM judged GROUP BY story_id"""

MISSED_POSTS_AUDIT = f"""
WITH {DAILY_RUNS}
SELECT id, thread_id, created_at, seen_at,
    CASE WHEN created_at IS NULL THEN 'no_time'
        WHEN NOT EXISTS (FROM schedule WHERE served = thread_id AND run_date > seen_at)
            THEN 'not_served'
        ELSE 'behind_checkpoint' END AS reason
FROM job_posts WHERE id NOT IN (SELECT id FROM landed)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_at) = 1"""

LAYER_RECONCILIATION = f"""
WITH {sql.GOLD},
stages AS (
    SELECT run_date, count(*) AS landed, count(text) AS texts,
        (SELECT count(*) FROM by_id WHERE by_id.run_date = records.run_date) AS ids,
        (SELECT count(*) FROM posts WHERE posts.run_date = records.run_date) AS survivors,
        (SELECT count(*) FROM posts WHERE posts.run_date = records.run_date
            AND len(roles) + len(tech_stack) = 0) AS bare,
        (SELECT count(*) FROM gold WHERE gold.run_date = records.run_date) AS flattened
    FROM records WHERE run_date IS NOT NULL GROUP BY run_date)
SELECT run_date, landed AS bronze_rows, landed - texts AS null_text, texts - ids AS repeated_id,
    ids - survivors AS repeated_text, survivors AS silver_rows, bare AS absent_from_gold,
    flattened AS gold_rows
FROM stages"""

EXTRACTION_COVERAGE = f"""
WITH {sql.DAILY_POSTS},
found AS (
    SELECT {sql.MONTH} AS month,
        [{sql.HAS_KNOWN_COMPANY}, location <> 'Not Mentioned', len(roles) > 0, len(tech_stack) > 0] AS has
    FROM posts)
SELECT month, count(*) AS posts, count(*) FILTER (has[1]) AS with_company,
    count(*) FILTER (has[2]) AS with_location, count(*) FILTER (has[3]) AS with_roles,
    count(*) FILTER (has[4]) AS with_tech, count(*) FILTER (list_bool_and(has)) AS complete,
    count(*) FILTER (NOT list_bool_or(has)) AS nothing_found
FROM found GROUP BY month"""

RULE_LABEL_CONFUSION = f"""
WITH {sql.DISTINCT_POSTS},
verdicts AS (
    SELECT unnest(['work_mode', 'seniority']) AS field,
        unnest([work_mode, post_labels.seniority]) AS label,
        unnest([location, described.seniority]) AS rule_label
    FROM described JOIN post_labels ON post_id = id)
SELECT field, label, rule_label, count(*) AS posts,
    count(*) / sum(count(*)) OVER (PARTITION BY field, label) AS share
FROM verdicts WHERE label IS NOT NULL GROUP BY field, label, rule_label"""
