"""Build LLM requests and validate the replies against the expected schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    forall,
    from_json,
    lit,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from hiringlake.functions import fields
from hiringlake.functions.expressions import first_match, coalesce_empty_array
from hiringlake.functions.strict_json import parse_object
from hiringlake.operators.frames import with_column_once, last_per_key

# The adverts in the two few-shot examples are fictional.
PROMPT = """\
The user's message is a job advert. Answer with one bare JSON object: no prose and no code fence.
It has exactly these four keys:
  "roles": a list of strings, the job titles on offer
  "tech_stack": a list of strings, the technologies named
  "location": a string, or null
  "company": a string, or null
Report only what the advert states, in its own words. Where it is silent, give [] or null.

Advert: Tidewell Ferries | Data Engineer, Analyst | Bergen | We plan sailings with dbt and Kafka.
Answer: {"roles": ["Data Engineer", "Analyst"], "tech_stack": ["dbt", "Kafka"], \
"location": "Bergen", "company": "Tidewell Ferries"}

Advert: Our small team, still unannounced, needs its first iOS developer. Good pay, no meetings.
Answer: {"roles": ["iOS developer"], "tech_stack": ["iOS"], "location": null, "company": null}"""

LIST_FIELDS = ("roles", "tech_stack")
TEXT_FIELDS = ("location", "company")

_JSON_STRING_PATTERN = r'"((?:[^"\\]+|\\.)*+"?)'
_STRING_MARKER = "_"


def build_model_requests(
    posts: DataFrame, prompt: str = PROMPT, *extra_cols: str
) -> DataFrame:
    """Build one JSON chat ``request`` per post ``id``, with the full text and temperature 0."""

    def build_message(role: str, content: Column) -> Column:
        return struct(lit(role).alias("role"), content.alias("content"))

    messages = array(
        build_message("system", lit(prompt)), build_message("user", col("text"))
    )
    request = to_json(struct(lit(0).alias("temperature"), messages.alias("messages")))
    return posts.filter(col("id").isNotNull()).select(
        "id", request.alias("request"), *extra_cols
    )


def has_failed() -> Column:
    """Return whether a request resulted in an error or a null reply."""
    return col("error").isNotNull() | col("reply").isNull()


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replace ``reply`` and ``error`` with a ``status`` and the four typed fields.

    The status is "failed", "not_json", "bad_schema" or "ok". All fields are null unless the status
    is "ok", in which case the two arrays are never null.
    """
    # Parsing a field as a string also accepts numbers and objects as raw JSON text. To identify
    # actual strings, first prefix every string in the reply, including keys, with a marker.
    marked_json = regexp_replace("reply", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1')
    schema = ", ".join(
        f"{_STRING_MARKER}{name} string" for name in (*LIST_FIELDS, *TEXT_FIELDS)
    )
    document = col("_document")
    matches_schema, values = lit(True), {}
    for name in LIST_FIELDS:
        raw_value = coalesce(document[_STRING_MARKER + name], lit("[]"))
        items = from_json(raw_value, "array<string>")
        matches_schema &= raw_value.startswith("[") & forall(items, _is_string)
        values[name] = transform(items, _strip_marker)
    for name in TEXT_FIELDS:
        raw_value = document[_STRING_MARKER + name]
        matches_schema &= raw_value.isNull() | _is_string(raw_value)
        values[name] = _strip_marker(raw_value)
    status = first_match(
        [
            (has_failed(), "failed"),
            (document.isNull(), "not_json"),
            (matches_schema, "ok"),
        ],
        "bad_schema",
    )

    parsed = with_column_once(replies, "_document", parse_object(marked_json, schema))
    is_ok = col("status") == "ok"
    return (
        with_column_once(parsed, "status", status)
        .withColumns({name: when(is_ok, value) for name, value in values.items()})
        .drop("reply", "error", "_document")
    )


def get_latest_replies(replies: DataFrame) -> DataFrame:
    """Return the latest reply for each post."""
    with_post_id = replies.filter(col("post_id").isNotNull())
    return last_per_key(with_post_id, ["post_id"], ["replied_at", "request_id"])


def with_answer(posts: DataFrame, replies: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``answer``: the latest valid reply's fields and request ID. Post IDs must be unique."""
    latest_valid = get_latest_replies(
        parse_replies(replies).filter(col("status") == "ok")
    )
    answer = struct("request_id", *LIST_FIELDS, *TEXT_FIELDS).alias("answer")
    return posts.join(
        latest_valid.select(col("post_id").alias("id"), answer), "id", how
    )


def fill_from_model(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Return company, roles and seniority per post, falling back from rules to model output."""
    model_company = col("answer.company")
    model_roles = array_remove("answer.roles", "")
    company = _coalesce_with_source(
        (fields.is_named(col("company")), col("company")),
        (model_company != "", model_company),
    )
    roles = _coalesce_with_source(
        (size("roles") > 0, col("roles")), (size(model_roles) > 0, model_roles)
    )
    enriched = with_answer(posts, replies, "left").select(
        "id", company.alias("company"), roles.alias("roles")
    )
    return enriched.select(
        "id",
        col("company.value").alias("company"),
        coalesce("company.source", lit("none")).alias("company_source"),
        coalesce_empty_array("roles.value").alias("roles"),
        coalesce("roles.source", lit("none")).alias("roles_source"),
        fields.seniority(col("roles.value")).alias("seniority"),
    )


def _coalesce_with_source(
    rule_result: tuple[Column, Column], model_result: tuple[Column, Column]
) -> Column:
    """Return the ``value`` and ``source`` of the first usable ``(is_usable, value)`` pair."""
    return first_match(
        (is_usable, struct(value.alias("value"), lit(source).alias("source")))
        for source, (is_usable, value) in {
            "rules": rule_result,
            "model": model_result,
        }.items()
    )


def _is_string(value: Column) -> Column:
    return value.startswith(_STRING_MARKER)


def _strip_marker(value: Column) -> Column:
    return substr(value, lit(len(_STRING_MARKER) + 1))
