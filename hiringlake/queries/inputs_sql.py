"""DuckDB SQL expressions and CTEs for the shared query inputs.

Each rule is implemented as simply as possible, ignoring scalability, to provide an independent
check of the Spark jobs. The raw tables must be registered as views in a UTC session.
"""

import html

SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
NON_SPACE = r"[^\t-\r\x1c-\x1f\x85\p{Z}]"
WORD = r"[\p{L}\p{N}_]"
NON_WORD = r"[^\p{L}\p{N}_]"

HAS_KNOWN_COMPANY = (
    "(company NOT IN ('', 'Unknown') AND NOT starts_with(company, '[UNKNOWN]'))"
)
MONTH = "strftime(run_date, '%Y-%m')"

# Named HTML entities to decode, in addition to all numeric character references.
_ENTITY_NAMES = "amp; lt; gt; quot; apos; nbsp; middot; copy; copy #150;".split()


def quote_literals(*values: str) -> str:
    """Format strings as a comma-separated list of escaped SQL literals."""
    return ", ".join("'" + value.replace("'", "''") + "'" for value in values)


def strip(text: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def words(text: str) -> str:
    """Split text on whitespace into a list of words."""
    return f"regexp_extract_all({text}, '{NON_SPACE}+')"


def lower(text: str) -> str:
    """Lowercase using full Unicode rules, adding the dotted I and final sigma that DuckDB lacks."""
    final_sigma = rf"regexp_replace({text}, '(\p{{L}})Σ(\P{{L}}|$)', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def iso_time(epoch: str) -> str:
    """Format epoch seconds as an ISO 8601 string, or null if zero or out of range."""
    return f"""CASE WHEN {epoch} <> 0 AND {epoch} BETWEEN -62135596800 AND 253402300799
        THEN strftime(make_timestamp({epoch} * 1000000), '%Y-%m-%dT%H:%M:%S') END"""


def landing_date(file_name: str) -> str:
    """Parse the run date from a bronze file name."""
    date_text = (
        rf"regexp_extract({file_name}, '(?s)^jobs_(\d{{4}}-\d\d-\d\d).*\.json$', 1)"
    )
    return f"TRY_CAST({date_text} AS DATE)"


def join_with_pipes(strings: str) -> str:
    """Convert a list to a pipe-delimited string."""
    return f"coalesce(array_to_string({strings}, '|'), '')"


def clean_html(body: str) -> str:
    """Convert HTML to plain text with trimmed, non-blank lines."""
    markup_pattern = (
        r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
        r'|<[a-z](?:=\s*"[^"]*"|[^>])*>|<[/!?][^>]*>'
    )
    decoded = _decode_entities(f"coalesce({body}, '')")
    text = _decode_entities(
        f"regexp_replace({decoded}, '{markup_pattern}', chr(10), 'g')"
    )
    lines = (
        rf"regexp_split_to_array({text}, '[\n-\r\x1c-\x1e\x85\x{{2028}}\x{{2029}}]')"
    )
    non_blank_lines = (
        f"[line FOR line IN [{strip('raw')} FOR raw IN {lines}] IF line <> '']"
    )
    return f"coalesce(array_to_string({non_blank_lines}, chr(10)), '')"


def seniority(roles: str) -> str:
    """Classify seniority from a list of job titles."""
    roles_text = lower(f"array_to_string({roles}, ' ')")
    return f"""CASE WHEN len({roles}) = 0 THEN NULL
        WHEN {roles_text} LIKE '%principal%' THEN 'Principal'
        WHEN {roles_text} LIKE '%staff%' THEN 'Staff'
        WHEN {roles_text} LIKE '%lead%' THEN 'Lead'
        WHEN {roles_text} LIKE '%manager%' THEN 'Manager'
        WHEN regexp_matches({roles_text}, 'senior|sr') THEN 'Senior'
        WHEN regexp_matches({roles_text}, 'junior|jr') THEN 'Junior'
        WHEN {roles_text} LIKE '%intern%' THEN 'Intern'
        ELSE 'Mid' END"""


def alias_map(alias_table: str = "tech_aliases") -> str:
    """Select the latest valid dictionary entry for each lowercased alias."""
    return f"""
    SELECT {lower("name_stack")} AS alias, standard_name, category, is_verified,
        count(*) OVER (PARTITION BY alias) AS entries
    FROM {alias_table} WHERE name_stack <> '' AND standard_name <> ''
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY alias)"""


def matches(
    source: str, alias_table: str = "tech_aliases", by_token: bool = False
) -> str:
    """Match every alias against every distinct ``text`` in ``source``.

    Sentinel characters are inserted at each valid boundary, reducing the match to a substring search.
    """
    if by_token:
        replace_args = rf"'{NON_WORD}', chr(2) || '\0' || chr(1), 'g'"
        delimited_alias = f"chr(1) || regexp_replace(alias, {replace_args}) || chr(2)"
    else:
        replace_args = rf"'{WORD}+', chr(1) || '\0' || chr(1), 'g'"
        delimited_alias = (
            f"chr(1) || trim(regexp_replace(alias, {replace_args}), chr(1)) || chr(1)"
        )
    return f"""
    SELECT text, alias, standard_name, category
    FROM (SELECT DISTINCT text, regexp_replace(' ' || {lower("text")} || ' ', {replace_args}) AS marked
        FROM {source})
    JOIN (SELECT *, {delimited_alias} AS needle FROM ({alias_map(alias_table)})) ON contains(marked, needle)"""


def with_tech_stack(
    source: str, alias_table: str = "tech_aliases", by_token: bool = False
) -> str:
    """Add a ``tech_stack`` column to ``source``."""
    return f"""
    SELECT {source}.*, coalesce(names, []) AS tech_stack
    FROM {source} LEFT JOIN (
        SELECT text, list_sort(list(DISTINCT standard_name)) AS names
        FROM ({matches(source, alias_table, by_token)}) GROUP BY text
    ) USING (text)"""


def silver(records: str, per_date: bool, tiebreakers: str = "author") -> str:
    """Build the ``by_id``, ``by_text``, ``described`` and ``posts`` CTEs from dated bronze records.

    ``tiebreakers`` lists the final sort columns used for deduplication.
    """
    dedup_scope = ", run_date" if per_date else ""
    order_by = f"ORDER BY run_date, created_at, id, text, {tiebreakers}"
    return f"""
by_id AS (
    SELECT run_date, id, {tiebreakers}, text, created_at FROM {records} WHERE text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id{dedup_scope} {order_by}) = 1),
by_text AS (FROM by_id QUALIFY row_number() OVER (PARTITION BY text{dedup_scope} {order_by}) = 1),
described AS (
    SELECT *, {seniority("roles")} AS seniority FROM (
        SELECT *, id AS original_id, {lower("text")} AS text_clean, {COMPANY} AS company,
            {WORK_MODE} AS location, {ROLES} AS roles
        FROM by_text)),
posts AS ({with_tech_stack("described")})"""


def _decode_entities(text: str) -> str:
    entity_cases = " ".join(
        f"WHEN starts_with(piece, '{name}') "
        f"THEN {quote_literals(html.unescape('&' + name))} || piece[{len(name) + 1}:]"
        for name in _ENTITY_NAMES
    )
    return f"""array_to_string(list_transform(string_split({text}, '&'), lambda piece, place:
        CASE WHEN place = 1 THEN piece {entity_cases}
        WHEN regexp_matches(piece, '^#([0-9]+|[xX][0-9a-fA-F]+);')
            THEN chr(('0' || split_part(piece, ';', 1)[2:])::INT) || piece[instr(piece, ';') + 1:]
        ELSE '&' || piece END), '')"""


def _cut(separator: str) -> str:
    return strip(f"split_part(split_part(text, '{separator}', 1), '(', 1)")


_HEADER = "split_part(text, chr(10), 1)"

COMPANY = f"""CASE WHEN contains(text, '|') THEN {_cut("|")}
    WHEN contains(text, '—') THEN {_cut("—")}
    WHEN contains(text, ' - ') THEN {_cut(" - ")}
    WHEN text ILIKE 'at %' THEN {strip(lower("text[4:]"))}
    WHEN len({words(_HEADER)}) > 0 THEN '[UNKNOWN]' || array_to_string({words(_HEADER)}[:2], ' ')
    ELSE 'Unknown' END"""

WORK_MODE = f"""CASE
    WHEN regexp_matches({lower("text")}, 'on-site|onsite|in-office|in office|in-person')
        THEN 'Onsite'
    WHEN contains({lower("text")}, 'hybrid') THEN 'Hybrid'
    WHEN regexp_matches({lower("text")}, 'remote|anywhere|wfh') THEN 'Remote'
    ELSE 'Not Mentioned' END"""

ROLES = f"""coalesce([title FOR title IN [
    {strip("split_part(segment, ' - ', 1)")} FOR segment IN string_split({_HEADER}, '|')[2:]
    IF NOT starts_with({strip("segment")}, 'http') AND list_has_any(
        regexp_extract_all({lower("segment")}, '{WORD}+'),
        ['architect', 'developer', 'developers', 'devrel', 'engineer', 'engineers', 'lead',
         'manager', 'product', 'senior', 'staff', 'swe'])
    ] IF title <> ''], [])"""

_PAY_PATTERN = "|".join(
    rf"[{symbol}]\d{{2,3}}(?:[kK]|,\d{{3}})? *(?:-|–|to) *[{symbol}]?\d{{2,3}}(?:[kK]|,\d{{3}})"
    for symbol in "$€£"
)
_PAY_TEXT = f"nullif(regexp_extract(text, '({_PAY_PATTERN})(?:$|[^A-Za-z0-9])', 1), '')"
CURRENCY = f"left({_PAY_TEXT}, 1)"
PAY_AMOUNTS = rf"""[if(len(digits) > 3, digits::BIGINT, digits::BIGINT * 1000)
    FOR digits IN regexp_extract_all(replace({_PAY_TEXT}, ',', ''), '\d+')]"""

BODY = "coalesce(nullif(text, ''), nullif(comment_text, ''))"

THREADS = """
threads AS (
    SELECT object_id AS thread_id, title, created_at,
        row_number() OVER (ORDER BY created_at DESC NULLS LAST, object_id DESC) AS age
    FROM story_hits
    WHERE author = 'whoishiring' AND starts_with(title, 'Ask HN: Who is hiring?'))"""

JOB_POSTS = f"""{THREADS},
cleaned AS (
    SELECT object_id AS id, story_id, parent_id, author, {BODY} AS body,
        {clean_html(BODY)} AS text, {iso_time("created_at_i")} AS created_at, created_at_i, seen_at
    FROM comment_hits),
job_posts AS (
    SELECT thread_id, cleaned.* FROM cleaned
    JOIN threads ON story_id::VARCHAR = thread_id AND parent_id::VARCHAR = thread_id
    WHERE len({words("text")}) > 50)"""

RECORDS = (
    f"records AS (SELECT *, {landing_date('file_name')} AS run_date FROM bronze_posts)"
)

DAILY_POSTS = (
    f"{RECORDS}, {silver('(FROM records WHERE run_date IS NOT NULL)', per_date=True)}"
)

DISTINCT_POSTS = f"{RECORDS}, {silver('records', per_date=False)}"

GOLD_FROM_POSTS = """
gold AS (
    SELECT run_date, id AS job_id, company, location, seniority, text_clean AS description,
        roles[place] AS role, tech_stack[place] AS tech
    FROM (SELECT *, unnest(range(1, greatest(len(roles), len(tech_stack)) + 1)) AS place
        FROM posts))"""

GOLD = f"{DAILY_POSTS}, {GOLD_FROM_POSTS}"
