"""DuckDB reference SQL for the ingestion queries."""

from hiringlake.queries.inputs_sql import BODY, JOB_POSTS, THREADS, words

_RESOLVED_CHECKPOINTS = r"""
readable AS (
    SELECT thread_id, CASE WHEN regexp_full_match(checkpoint,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
        THEN floor(epoch(TRY_CAST(checkpoint AS TIMESTAMPTZ)))::BIGINT END AS seconds
    FROM thread_checkpoints),
resolved AS (
    SELECT threads.thread_id, age, coalesce(seconds, 1767225600) AS checkpoint_epoch,
        CASE WHEN seconds IS NOT NULL THEN 'stored'
            WHEN readable.thread_id IS NOT NULL THEN 'unreadable' ELSE 'missing' END AS origin
    FROM threads LEFT JOIN readable ON threads.thread_id = readable.thread_id)"""

# Replay the daily runs sequentially. Each row of the "runs" CTE holds the state after one run.
DAILY_RUNS = f"""RECURSIVE {JOB_POSTS},
schedule AS MATERIALIZED (
    SELECT run_date, strftime(run_date, '%Y-%m-01T00:00:00') AS month_start,
        (SELECT arg_min(thread_id, age) FROM threads WHERE created_at < run_date::VARCHAR) AS served
    FROM (SELECT unnest(generate_series(DATE '2024-08-01', DATE '2026-01-19', INTERVAL 1 DAY))::DATE
        AS run_date)),
visible AS MATERIALIZED (
    SELECT run_date, served, month_start, max(created_at) AS newest
    FROM schedule LEFT JOIN job_posts ON thread_id = served AND seen_at < run_date GROUP BY ALL),
runs AS (
    SELECT DATE '2024-07-31' AS run_date, NULL::VARCHAR AS served, NULL::VARCHAR AS began,
        NULL::VARCHAR AS saved
    UNION ALL
    SELECT today.run_date, today.served,
        coalesce(if(today.served = runs.served, runs.saved, NULL), month_start) AS began_today,
        if(newest > began_today, newest, if(today.served = runs.served, runs.saved, NULL))
    FROM runs JOIN visible AS today ON today.run_date = runs.run_date + 1),
landed AS (
    SELECT run_date, thread_id, id, author, text, created_at
    FROM runs JOIN job_posts ON thread_id = served AND seen_at < run_date AND created_at > began)"""

HIRING_THREADS = f"""
WITH {THREADS}
SELECT thread_id, 'forum' AS source, title, created_at,
    'https://forum.example/item?id=' || thread_id AS url, age = 1 AS is_latest
FROM threads"""

RESOLVE_CHECKPOINTS = f"""
WITH {THREADS}, {_RESOLVED_CHECKPOINTS} SELECT thread_id, checkpoint_epoch, origin FROM resolved"""

TOP_LEVEL_COMMENTS = f"""
WITH {THREADS}
SELECT thread_id, object_id, author, seen_at
FROM comment_hits JOIN threads ON story_id::VARCHAR = thread_id AND parent_id = story_id"""

FILTER_SINCE_CHECKPOINT = f"""
WITH {THREADS}, {_RESOLVED_CHECKPOINTS}
SELECT thread_id, object_id, created_at_i, checkpoint_epoch
FROM comment_hits JOIN resolved ON story_id::VARCHAR = thread_id AND parent_id = story_id
WHERE created_at_i > checkpoint_epoch AND created_at_i <> 0 AND created_at_i <= 253402300799"""

COALESCE_BODY = f"""
SELECT object_id, seen_at, {BODY} AS body FROM comment_hits WHERE body IS NOT NULL"""

CLEAN_HTML = f"""
WITH {JOB_POSTS}
SELECT id AS object_id, seen_at, text AS cleaned, len({words("text")})::INT AS words FROM cleaned"""

PROJECT_BRONZE = f"""
WITH {JOB_POSTS} SELECT id, author, text, created_at FROM cleaned WHERE len({words("text")}) > 50"""

BATCH_HIGH_WATER_MARK = f"""
WITH {JOB_POSTS}
SELECT thread_id, max(created_at) AS checkpoint, count(*) AS posts FROM job_posts GROUP BY ALL"""

INGEST_LATEST_THREAD = f"""
WITH {JOB_POSTS}, {_RESOLVED_CHECKPOINTS}
SELECT id, author, text, created_at FROM job_posts JOIN resolved USING (thread_id)
WHERE age = 1 AND created_at IS NOT NULL AND created_at_i > checkpoint_epoch"""

INGEST_DAILY_CATCHUP = f"WITH {DAILY_RUNS} SELECT * FROM landed"

INGEST_ALL_THREADS = f"""
WITH {JOB_POSTS} SELECT thread_id, id, author, text, created_at FROM job_posts"""

ADVANCE_CHECKPOINTS = f"""
WITH {JOB_POSTS}, {_RESOLVED_CHECKPOINTS},
batches AS (
    SELECT thread_id, origin, max(created_at) AS newest, count(*) AS size
    FROM job_posts JOIN resolved USING (thread_id)
    WHERE created_at IS NOT NULL AND created_at_i > checkpoint_epoch GROUP BY ALL)
SELECT thread_id, coalesce(newest, checkpoint) AS checkpoint, coalesce(size, 0) AS posts,
    CASE WHEN newest IS NULL THEN 'unchanged' WHEN origin = 'missing' THEN 'inserted'
        ELSE 'updated' END AS action
FROM thread_checkpoints FULL JOIN batches USING (thread_id)"""

UPSERT_CURRENT_POSTS = f"""
WITH {JOB_POSTS}
SELECT DISTINCT id, thread_id, author, text, created_at, seen_at FROM job_posts
WHERE seen_at = (SELECT max(seen_at) FROM comment_hits WHERE object_id = id)"""
