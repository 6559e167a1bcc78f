"""DuckDB reference SQL for the scan queries."""

from hiringlake.queries.inputs_sql import (
    RECORDS,
    clean_html,
    iso_time,
    landing_date,
    words,
)

_RESPONSES = """
documents AS (SELECT *, if(json_valid(body), body, NULL)::JSON AS page FROM search_pages),
usable AS (
    SELECT *, coalesce(json_extract(page, '$.hits[*]'), []) AS hits,
        if(json_type(page, '$.nbPages') IN ('BIGINT', 'UBIGINT'), (page->>'nbPages')::HUGEINT, 0)
            AS page_count
    FROM documents
    WHERE http_status = 200 AND json_type(page) = 'OBJECT'
        AND coalesce(json_type(page, '$.hits'), 'NULL') IN ('NULL', 'ARRAY')
        AND list_has_all(['OBJECT'], json_type(page, '$.hits[*]'))),
hits AS (
    SELECT response_id, (place - 1)::INT AS position, hit->>'objectID' AS object_id,
        TRY_CAST(hit->>'story_id' AS BIGINT) AS story_id,
        TRY_CAST(hit->>'parent_id' AS BIGINT) AS parent_id,
        hit->>'author' AS author, hit->>'title' AS title, hit->>'created_at' AS created_at,
        hit->>'text' AS text, hit->>'comment_text' AS comment_text,
        TRY_CAST(hit->>'created_at_i' AS BIGINT) AS created_at_i
    FROM (SELECT response_id, unnest(hits) AS hit, generate_subscripts(hits, 1) AS place
        FROM usable))"""

SCAN_SEARCH_HITS = f"WITH {_RESPONSES} SELECT * FROM hits"

SCAN_THREAD_PAGES = f"""
WITH RECURSIVE {_RESPONSES},
chosen AS MATERIALIZED (
    SELECT fetch_id, page_no, thread_id, response_id,
        len(hits) = 0 OR page_no >= page_count - 1 AS stops
    FROM usable WHERE thread_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY fetch_id, page_no ORDER BY fetched_at DESC, response_id DESC) = 1),
walk AS (
    FROM chosen WHERE page_no = 0
    UNION ALL
    SELECT chosen.* FROM walk JOIN chosen
        ON chosen.fetch_id = walk.fetch_id AND chosen.page_no = walk.page_no + 1
    WHERE NOT walk.stops)
SELECT fetch_id, page_no, position, thread_id, object_id, parent_id, author, text, comment_text,
    created_at_i
FROM walk JOIN hits USING (response_id)
WHERE fetch_id IN (SELECT fetch_id FROM walk WHERE stops)"""

SCAN_THREAD_CHILDREN = f"""
SELECT * FROM (
    SELECT thread_id, child.id::VARCHAR AS id, child.author AS author,
        {clean_html("child.text")} AS text, {iso_time("child.created_at_i")} AS created_at
    FROM (SELECT thread_id, unnest(children) AS child FROM thread_documents))
WHERE len({words("text")}) > 30"""

SCAN_BRONZE_FILES = f"""
WITH files AS (
    SELECT file_path, if(json_valid(content), content, NULL)::JSON AS parsed FROM bronze_files
    WHERE ends_with(file_path, '.json')),
lists AS (
    SELECT file_path,
        if(json_type(parsed) = 'OBJECT', [parsed], json_extract(parsed, '$[*]')) AS items
    FROM files WHERE list_has_all(['OBJECT'], json_type(parsed, '$[*]')))
SELECT file_path, (place - 1)::INT AS position,
    {landing_date("split_part(file_path, '/', -1)")} AS run_date, item->>'id' AS id,
    item->>'author' AS author, item->>'text' AS text, item->>'created_at' AS created_at
FROM (SELECT file_path, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM lists)"""

SINK_BRONZE_JSON = f"""
SELECT 'jobs_2026-01-19-00-00-00.json' AS file_name, DATE '2026-01-19' AS run_date, id, author,
    text, created_at
FROM ({SCAN_THREAD_CHILDREN})"""

SCAN_BRONZE_ALL = (
    f"WITH {RECORDS} SELECT run_date, id, author, text, created_at FROM records"
)

SCAN_BRONZE_DAY = f"{SCAN_BRONZE_ALL} WHERE run_date = DATE '2026-01-03'"
