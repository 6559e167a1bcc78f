"""DuckDB reference SQL for the output tables of the streaming queries."""

from hiringlake.queries import inputs_sql as sql
from hiringlake.queries.ingest_sql import UPSERT_CURRENT_POSTS
from hiringlake.queries.layers_sql import GOLD_BUILD
from hiringlake.queries.model_sql import PARSED_REPLIES
from hiringlake.queries.scans_sql import SCAN_BRONZE_FILES

REFRESH_ON_ARRIVAL = GOLD_BUILD

STREAM_INGEST_HITS = f"""
WITH {sql.JOB_POSTS}
SELECT DISTINCT id, seen_at, thread_id, author, text, created_at FROM job_posts"""

STREAM_THREAD_CHECKPOINTS = f"""
WITH {sql.JOB_POSTS}
SELECT thread_id, count(*) AS posts, max(created_at) AS checkpoint, max(seen_at) AS last_seen_at
FROM job_posts GROUP BY thread_id"""

STREAM_DEDUP_POSTS = f"""
WITH {sql.RECORDS}
SELECT text, first(id ORDER BY run_date, created_at, id) AS id, min(run_date) AS first_date,
    max(run_date) AS last_date, count(*) AS copies
FROM records WHERE text IS NOT NULL GROUP BY text"""

STREAM_TECH_WINDOWS = f"""
WITH {sql.JOB_POSTS},
timely AS (FROM job_posts WHERE seen_at <= created_at::TIMESTAMP + INTERVAL 48 HOUR),
mentions AS (SELECT id, created_at, unnest(tech_stack) AS tech FROM ({sql.with_tech_stack("timely")}))
SELECT window_start, tech, count(DISTINCT id) AS posts
FROM (SELECT *, created_at[:10]::DATE - unnest(range(7))::INT AS window_start FROM mentions)
GROUP BY ALL"""

STREAM_POSTS_WITH_REPLIES = f"""
WITH {sql.RECORDS}, {PARSED_REPLIES},
landings AS (
    SELECT DISTINCT id, run_date FROM records
    WHERE id IS NOT NULL AND run_date IS NOT NULL AND text IS NOT NULL)
SELECT id, run_date, request_id, coalesce(status, 'unanswered') AS status
FROM landings LEFT JOIN replies
    ON post_id = id AND replied_at >= run_date AND replied_at < run_date + INTERVAL 72 HOUR"""

STREAM_THREADS_TO_GOLD = f"""
WITH live AS (SELECT *, seen_at::DATE AS run_date FROM ({UPSERT_CURRENT_POSTS})),
{sql.silver("live", per_date=True)}, {sql.GOLD_FROM_POSTS}
FROM gold"""

RECOVER_BRONZE_UPLOADS = f"""
WITH delivered AS ({SCAN_BRONZE_FILES}),
{sql.silver("(FROM delivered WHERE run_date IS NOT NULL)", True, "author, file_path")},
uploads AS (
    SELECT file_path, {sql.landing_date("split_part(file_path, '/', -1)")} AS run_date,
        if(json_valid(content), content, NULL)::JSON AS parsed
    FROM bronze_files)
SELECT file_path, run_date,
    CASE WHEN NOT ends_with(file_path, '.json') THEN 'ignored'
        WHEN (json_type(parsed) IN ('OBJECT', 'ARRAY')
            AND list_has_all(['OBJECT'], json_type(parsed, '$[*]'))) IS NOT TRUE THEN 'quarantined'
        WHEN run_date IS NULL THEN 'undated' ELSE 'loaded' END AS status,
    (SELECT count(*) FROM delivered WHERE file_path = uploads.file_path) AS records,
    (SELECT count(*) FROM posts WHERE file_path = uploads.file_path) AS silver_rows,
    (SELECT coalesce(sum(greatest(len(roles), len(tech_stack))), 0)::BIGINT
        FROM posts WHERE file_path = uploads.file_path) AS gold_rows
FROM uploads"""
