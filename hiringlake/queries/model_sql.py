"""DuckDB reference SQL for the language model queries."""

from hiringlake.queries import inputs_sql as sql

PARSED_REPLIES = """
judged AS (
    SELECT *, CASE WHEN error IS NOT NULL OR reply IS NULL THEN 'failed'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN list_has_all(['NULL', 'ARRAY'], json_type(body, ['$.roles', '$.tech_stack']))
            AND list_has_all(['VARCHAR'], json_type(body, '$.roles[*]'))
            AND list_has_all(['VARCHAR'], json_type(body, '$.tech_stack[*]'))
            AND list_has_all(['NULL', 'VARCHAR'], json_type(body, ['$.location', '$.company']))
            THEN 'ok'
        ELSE 'bad_schema' END AS status
    FROM (SELECT *, if(json_valid(reply), reply, NULL)::JSON AS body FROM model_replies)),
replies AS (
    SELECT request_id, post_id, replied_at, status, good->>'$.roles[*]' AS model_roles,
        good->>'$.tech_stack[*]' AS model_techs, good->>'location' AS model_location,
        good->>'company' AS model_company
    FROM (SELECT *, if(status = 'ok', body, NULL) AS good FROM judged))"""

_IS_LATEST_REPLY = "row_number() OVER (PARTITION BY post_id ORDER BY replied_at DESC, request_id DESC) = 1"

_ANSWERS = f"""{sql.DISTINCT_POSTS}, {PARSED_REPLIES},
answers AS (FROM replies WHERE status = 'ok' QUALIFY {_IS_LATEST_REPLY})"""

_REPLY_COLUMNS = f"""if(status = 'ok', {sql.join_with_pipes("model_roles")}, NULL) AS roles,
    if(status = 'ok', {sql.join_with_pipes("model_techs")}, NULL) AS tech_stack,
    model_location AS location, model_company AS company"""

SAMPLE_POSTS = """
SELECT row_number() OVER (ORDER BY id, text)::INT AS position, id, text
FROM bronze_posts QUALIFY position <= 10"""

PARSE_MODEL_REPLIES = f"""
WITH {PARSED_REPLIES} SELECT request_id, post_id, status, {_REPLY_COLUMNS} FROM replies"""

EXTRACT_WITH_MODEL = f"""
WITH {sql.DISTINCT_POSTS}, {PARSED_REPLIES}
SELECT id, coalesce(status, 'failed') AS status, {_REPLY_COLUMNS}
FROM by_text LEFT JOIN (FROM replies QUALIFY {_IS_LATEST_REPLY}) ON post_id = id WHERE id IS NOT NULL"""

SILVER_FILL_FROM_MODEL = f"""
WITH {_ANSWERS},
sourced AS (
    SELECT *, [title FOR title IN model_roles IF title <> ''] AS offered,
        CASE WHEN {sql.HAS_KNOWN_COMPANY} THEN 'rules' WHEN model_company <> '' THEN 'model'
            ELSE 'none' END AS company_source
    FROM described LEFT JOIN answers ON post_id = id),
filled AS (
    SELECT *, if(len(roles) > 0, roles, coalesce(offered, [])) AS titles,
        CASE WHEN len(roles) > 0 THEN 'rules' WHEN len(offered) > 0 THEN 'model'
            ELSE 'none' END AS roles_source
    FROM sourced)
SELECT id,
    CASE company_source WHEN 'rules' THEN company WHEN 'model' THEN model_company END AS company,
    company_source, {sql.join_with_pipes("titles")} AS roles, roles_source,
    {sql.seniority("titles")} AS seniority
FROM filled"""

MODEL_GROUNDING_CHECK = f"""
WITH {_ANSWERS},
claims AS (
    SELECT post_id, request_id, 'roles' AS field, unnest(model_roles) AS value FROM answers
    UNION SELECT post_id, request_id, 'tech_stack', unnest(model_techs) FROM answers)
SELECT id, field, value, request_id FROM described JOIN claims ON post_id = id
WHERE NOT contains(text_clean, {sql.lower("value")})"""

MODEL_RULE_AGREEMENT = f"""
WITH {_ANSWERS},
answered AS (FROM posts JOIN answers ON post_id = id),
by_rule AS (SELECT id, unnest(tech_stack) AS tech, true AS in_rule FROM answered),
by_model AS (
    SELECT DISTINCT id, standard_name AS tech, true AS in_model
    FROM (SELECT id, unnest(model_techs) AS term FROM answered)
    JOIN ({sql.alias_map()}) ON alias = {sql.lower("term")})
SELECT tech, count(*) FILTER (in_rule AND in_model) AS in_both,
    count(*) FILTER (in_model IS NULL) AS rule_only,
    count(*) FILTER (in_rule IS NULL) AS model_only, in_both / count(*) AS agreement
FROM by_rule FULL JOIN by_model USING (id, tech) GROUP BY tech"""

SUGGEST_DICTIONARY_ENTRIES = f"""
WITH {_ANSWERS},
terms AS (
    SELECT DISTINCT post_id, {sql.lower(sql.strip("written"))} AS term
    FROM (SELECT post_id, unnest(model_techs) AS written FROM answers))
SELECT term, count(*) AS posts, min(run_date) AS first_date, max(run_date) AS last_date
FROM described JOIN terms ON post_id = id
WHERE term <> '' AND contains(text_clean, term)
    AND term NOT IN (SELECT alias FROM ({sql.alias_map()}))
GROUP BY term HAVING count(*) >= 2"""

EXTRACT_AND_STORE_REPLIES = f"""
WITH {sql.DISTINCT_POSTS}, {PARSED_REPLIES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY replied_at, request_id) AS place
    FROM replies),
counted AS (
    SELECT id, count(*) FILTER (replied_at < TIMESTAMP '2025-10-01') AS stored_before,
        greatest(stored_before, if(bool_or(place = 1 AND status <> 'failed'), 1, 2)) AS stored
    FROM by_text LEFT JOIN numbered ON post_id = id WHERE id IS NOT NULL GROUP BY id)
SELECT id, stored_before, stored - stored_before AS asked,
    coalesce(status, 'failed') AS status, {_REPLY_COLUMNS}
FROM counted LEFT JOIN numbered ON post_id = id AND place <= stored AND status <> 'failed'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY place DESC) = 1"""

HIRING_BY_PLACE = f"""
WITH {_ANSWERS},
stated AS (SELECT post_id, {sql.lower(sql.strip("model_location"))} AS text FROM answers),
placed AS (
    FROM posts JOIN (
        SELECT post_id, text AS place FROM stated WHERE {sql.WORK_MODE} = 'Not Mentioned'
    ) ON post_id = id AND place <> '' AND contains(text_clean, place)),
techs AS (
    SELECT place, list(tech ORDER BY n DESC, tech)[:5] AS top
    FROM (SELECT *, count(*) AS n FROM (SELECT place, unnest(tech_stack) AS tech FROM placed)
        GROUP BY ALL)
    GROUP BY place)
SELECT place, count(*) AS posts, count(DISTINCT company) FILTER ({sql.HAS_KNOWN_COMPANY}) AS companies,
    count(*) FILTER (location = 'Onsite') AS onsite,
    count(*) FILTER (location = 'Hybrid') AS hybrid,
    count(*) FILTER (location = 'Remote') AS remote,
    coalesce(array_to_string(top, '|'), '') AS top_techs
FROM placed LEFT JOIN techs USING (place) GROUP BY place, top"""
