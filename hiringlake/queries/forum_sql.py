"""DuckDB reference SQL for the forum queries."""

from hiringlake.queries.inputs_sql import JOB_POSTS, MONTH, RECORDS

THREAD_POSTING_CURVE = f"""
WITH {JOB_POSTS},
firsts AS (
    SELECT thread_id, id, min(created_at)[:10]::DATE AS posted_on
    FROM job_posts WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT thread_id, posted_on, (posted_on - min(posted_on) OVER thread)::INT AS day_no,
    count(*) AS posts, (sum(count(*)) OVER so_far)::BIGINT AS total_posts,
    sum(count(*)) OVER so_far / sum(count(*)) OVER thread AS total_share
FROM firsts GROUP BY thread_id, posted_on
WINDOW thread AS (PARTITION BY thread_id), so_far AS (PARTITION BY thread_id ORDER BY posted_on)"""

RESOLVE_REPLY_TREES = """
WITH RECURSIVE comments AS MATERIALIZED (
    SELECT object_id, parent_id, coalesce(parent_id = story_id, false) AS is_top FROM comment_hits
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY seen_at DESC) = 1),
placed AS (
    SELECT object_id, object_id AS root_id, 0 AS depth FROM comments WHERE is_top
    UNION ALL
    SELECT comments.object_id, root_id, depth + 1
    FROM placed JOIN comments ON parent_id::VARCHAR = placed.object_id AND NOT is_top)
SELECT object_id, root_id, depth,
    nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS tree_size
FROM comments LEFT JOIN placed USING (object_id)"""

REPOST_FAMILIES = """
WITH RECURSIVE versions AS MATERIALIZED (
    SELECT DISTINCT id, sha256(text) AS wording FROM bronze_posts
    WHERE id IS NOT NULL AND text <> ''),
spokes AS (SELECT id, min(id) OVER (PARTITION BY wording) AS hub FROM versions),
links AS MATERIALIZED (SELECT id AS near, hub AS far FROM spokes UNION SELECT hub, id FROM spokes),
reach AS (
    SELECT DISTINCT id AS origin, id FROM versions
    UNION SELECT origin, far FROM reach JOIN links ON near = id WHERE origin < far),
members AS (SELECT id, min(origin) AS family_id FROM reach GROUP BY id),
totals AS (
    SELECT family_id, count(DISTINCT id) AS family_ids, count(DISTINCT wording) AS family_texts
    FROM members JOIN versions USING (id) GROUP BY family_id)
SELECT id, family_id, family_ids, family_texts FROM members JOIN totals USING (family_id)"""

JOB_OPENINGS = f"""
WITH {RECORDS}
SELECT family_id, family_ids, family_texts, min(run_date) AS first_date, max(run_date) AS last_date,
    (last_date - first_date)::INT AS days_open, count(DISTINCT {MONTH}) AS months
FROM records JOIN ({REPOST_FAMILIES}) USING (id) WHERE text <> ''
GROUP BY family_id, family_ids, family_texts"""

# Exact baselines for checking the accuracy of the two approximate queries.

EXACT_ROLLING_AUTHORS = """
WITH signed AS (SELECT seen_at::DATE AS day, author FROM comment_hits WHERE author IS NOT NULL)
SELECT seen_on, count(*) AS hits, count(DISTINCT author) AS authors
FROM (SELECT DISTINCT day AS seen_on FROM signed)
JOIN signed ON day BETWEEN seen_on - 27 AND seen_on GROUP BY seen_on"""

EXACT_ARRIVAL_DELAYS = """
SELECT story_id, list_sort(list(floor(epoch(seen_at))::BIGINT - created_at_i)) AS delays
FROM (FROM comment_hits QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY seen_at) = 1)
WHERE created_at_i > 0 GROUP BY story_id"""
