"""Parse raw search API responses into hits.

A fetch is one paginated read of a thread. It ends at an empty page or at the last page according
to the reported page count. A fetch with a missing page yields no hits, because advancing the
checkpoint past a partially fetched thread would permanently skip the missing data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    schema_of_variant,
    size,
    struct,
    to_json,
    try_variant_get,
    when,
)

from hiringlake.functions.expressions import first_match
from hiringlake.functions.strict_json import (
    CORRUPT_RECORD_FIELD,
    has_no_nulls,
    parse_object,
)
from hiringlake.operators.frames import with_column_once, last_per_key
from hiringlake.operators.joins import look_up

# Column name -> (API field name, column type).
HIT_FIELDS = {
    "object_id": ("objectID", "string"),
    "story_id": ("story_id", "bigint"),
    "parent_id": ("parent_id", "bigint"),
    "author": ("author", "string"),
    "title": ("title", "string"),
    "created_at": ("created_at", "string"),
    "text": ("text", "string"),
    "comment_text": ("comment_text", "string"),
    "created_at_i": ("created_at_i", "bigint"),
}

# Read values as strings first, so a type mismatch nulls one field instead of invalidating the page.
_HIT_SCHEMA = ", ".join(f"{key} string" for key, _ in HIT_FIELDS.values())
_PAGE_SCHEMA = f"hits array<struct<{_HIT_SCHEMA}>>, nbPages variant"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``hits``, ``page_count`` and ``problem`` (null for usable responses)."""
    is_ok = col("http_status").eqNullSafe(200)
    page = col("_page")
    failure_reason = first_match(
        [
            (col("http_status").isNull(), "no_response"),
            (~is_ok, "http_error"),
            (page.isNull(), "not_json"),
            (
                page[CORRUPT_RECORD_FIELD].isNotNull() | ~has_no_nulls(page["hits"]),
                "bad_hits",
            ),
        ]
    )
    parsed = with_column_once(
        responses, "_page", when(is_ok, parse_object(col("body"), _PAGE_SCHEMA))
    )
    return parsed.withColumns(
        {
            "problem": failure_reason,
            "hits": when(failure_reason.isNull(), page["hits"]),
            "page_count": coalesce(_integer(page["nbPages"]), lit(0)),
        }
    ).drop("body", "_page")


def flatten_hits(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode to one row per hit, with its ``position`` and the response's ``extra_cols``."""
    hit = col("hit")
    hit_cols = (
        hit[key].try_cast(data_type).alias(name)
        for name, (key, data_type) in HIT_FIELDS.items()
    )
    hits = parsed.select(*extra_cols, posexplode("hits").alias("position", "hit"))
    return hits.select(*extra_cols, "position", *hit_cols)


def unusable_responses(parsed: DataFrame) -> DataFrame:
    """Return failed or malformed responses, identified by a non-null ``problem``."""
    return parsed.filter(col("problem").isNotNull()).drop("hits", "page_count")


def deduplicate_pages(parsed: DataFrame) -> DataFrame:
    """Keep the latest usable response per thread fetch and page, or else the latest failed one."""
    is_usable = col("problem").isNull()
    has_next = (size("hits") > 0) & (
        col("page_no").cast("bigint") + 1 < col("page_count")
    )
    attempts = parsed.filter(col("thread_id").isNotNull()).select(
        *(
            "fetch_id",
            "page_no",
            "thread_id",
            "fetched_at",
            "response_id",
            "page_count",
        ),
        is_usable.alias("usable"),
        (is_usable & ~coalesce(has_next, lit(False))).alias("is_last"),
    )
    return last_per_key(
        attempts, ["fetch_id", "page_no"], ["usable", "fetched_at", "response_id"]
    )


def summarize_fetches(pages: DataFrame) -> DataFrame:
    """Return ``last_page`` for each complete fetch and ``lacking_page`` for each incomplete one.

    ``pages`` is the output of :func:`deduplicate_pages`. Page 0 is always expected, as is the page
    after each usable page. Two aggregations find the first missing page without sorting.
    """
    page_no = col("page_no").cast("bigint")
    is_usable = col("usable") & (col("page_no") >= 0)

    def build_entry(page: Column, is_present: Column, is_last: Column) -> Column:
        return struct(
            page.alias("page"), is_present.alias("present"), is_last.alias("is_last")
        )

    false = lit(False)
    first_page = build_entry(lit(0).cast("bigint"), false, false)
    page_entries = when(
        is_usable,
        array(
            first_page,
            build_entry(page_no, ~false, col("is_last")),
            build_entry(page_no + 1, false, false),
        ),
    ).otherwise(array(first_page))
    fetch_bounds = (
        pages.select("fetch_id", inline(page_entries))
        .groupBy("fetch_id", "page")
        .agg(bool_or("present").alias("present"), bool_or("is_last").alias("is_last"))
        .groupBy("fetch_id")
        .agg(
            F.min(when(col("is_last"), col("page"))).alias("end"),
            F.min(when(~col("present"), col("page"))).alias("gap"),
        )
    )
    is_complete = coalesce(col("end") < col("gap"), false)
    return fetch_bounds.select(
        "fetch_id",
        when(is_complete, col("end")).alias("last_page"),
        when(~is_complete, col("gap")).alias("lacking_page"),
    )


def get_completed_fetch_hits(
    parsed: DataFrame, pages: DataFrame, fetch_summaries: DataFrame
) -> DataFrame:
    """Return the hits from pages 0 through ``last_page`` of each complete fetch."""
    completed_pages = look_up(
        pages, fetch_summaries, "fetch_id", spread_by=["page_no"]
    ).filter(col("page_no").between(0, col("last_page")))
    responses = parsed.join(
        completed_pages.select("response_id"), "response_id", "left_semi"
    )
    return flatten_hits(responses, "fetch_id", "page_no", "thread_id", "fetched_at")


def _integer(value: Column) -> Column:
    """Return a JSON integer as a bigint, or null for other types. Positive overflow is clamped."""
    number = try_variant_get(value, "$", "bigint")
    may_overflow = to_json(value).rlike(r"^\d{19,}\z")
    return first_match(
        [(schema_of_variant(value) == "BIGINT", number), (may_overflow, 2**63 - 1)]
    )
