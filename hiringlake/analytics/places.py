"""Hiring metrics by geographic location, as extracted from posts by the language model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lower,
    sort_array,
    struct,
    when,
)

from hiringlake.functions import fields
from hiringlake.functions.expressions import coalesce_empty_array
from hiringlake.functions.text import strip
from hiringlake.operators.ranking import top_per_group
from hiringlake.operators.replies import with_answer
from hiringlake.session import materialize_as_parquet

_WORK_MODES = ("Onsite", "Hybrid", "Remote")


def hiring_by_place(posts: DataFrame, replies: DataFrame, techs: int = 5) -> DataFrame:
    """Summarize posts, named companies, work modes and top technologies per lowercased ``place``.

    ``posts`` must have unique ids. A place is included only if it appears in the post text and is
    not a work mode, since models can hallucinate places or answer "Remote".
    """
    place = col("place")
    is_grounded = (place != "") & col("text_clean").contains(place)
    posts_with_place = materialize_as_parquet(
        with_answer(posts, replies)
        .withColumn("place", lower(strip(col("answer.location"))))
        .filter(is_grounded & ~fields.work_mode(place).isin(*_WORK_MODES))
        .select("place", "company", "location", "tech_stack")
    )
    company = when(fields.is_named(col("company")), col("company"))
    counts = posts_with_place.groupBy("place").agg(
        count("*").alias("posts"),
        count_distinct(company).alias("companies"),
        *(
            count_if(col("location") == mode).alias(mode.lower())
            for mode in _WORK_MODES
        ),
    )
    mentions = posts_with_place.select("place", explode("tech_stack").alias("tech"))
    mentions = mentions.groupBy("place", "tech").count()
    top_techs = (
        top_per_group(mentions, ["place"], [desc("count"), asc("tech")], techs)
        .groupBy("place")
        .agg(
            sort_array(collect_list(struct("position", "tech")))["tech"].alias(
                "top_techs"
            )
        )
    )
    return counts.join(top_techs, "place", "left").withColumn(
        "top_techs", coalesce_empty_array("top_techs")
    )
