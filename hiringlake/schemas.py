"""Explicit schema definitions. The library never infers schemas from data."""

RAW_TABLES = {
    "story_hits": "object_id string, author string, title string, created_at string",
    "comment_hits": (
        "object_id string, story_id bigint, parent_id bigint, author string, text string, "
        "comment_text string, created_at_i bigint, seen_at timestamp"
    ),
    "search_pages": (
        "response_id bigint, fetch_id bigint, thread_id string, page_no int, "
        "fetched_at timestamp, http_status int, body string"
    ),
    "thread_documents": (
        "thread_id bigint, fetched_at timestamp, "
        "children array<struct<id: bigint, author: string, text: string, created_at_i: bigint>>"
    ),
    "thread_checkpoints": "thread_id string, checkpoint string",
    "bronze_posts": "id string, author string, text string, created_at string, file_name string",
    "bronze_files": "file_path string, content string",
    "tech_aliases": (
        "entry_no bigint, name_stack string, standard_name string, category string, "
        "is_verified boolean"
    ),
    "model_replies": (
        "request_id bigint, post_id string, replied_at timestamp, reply string, error string"
    ),
    "post_labels": "post_id string, work_mode string, seniority string, role_category string",
    "identity_labels": "label_id bigint, post_id string, employer_no bigint, role_code string",
}

CHECKPOINTS = RAW_TABLES["thread_checkpoints"]

BRONZE_RECORD = "id string, author string, text string, created_at string"

BRONZE = RAW_TABLES["bronze_posts"]

DICTIONARY_ENTRY = (
    "name_stack string, standard_name string, category string, is_verified boolean"
)

ALIAS_MAP = "alias string, standard_name string, category string, is_verified boolean, entries bigint"

SILVER = (
    "run_date date, id string, author string, text string, created_at string, "
    "original_id string, comment_key int, text_clean string, company string, location string, "
    "roles array<string>, seniority string, tech_stack array<string>"
)

GOLD = (
    "run_date date, job_id string, company string, location string, seniority string, "
    "description string, role string, tech string"
)

GOLD_PAIRS = (
    "run_date date, job_id string, role string, tech string, company string, location string, "
    "seniority string"
)

DAILY_AUTHORS = "seen_on date, hits bigint, sketch binary"


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string, in order."""
    return [field.split()[0] for field in schema.split(",")]


BRONZE_FIELDS = tuple(column_names(BRONZE_RECORD))
