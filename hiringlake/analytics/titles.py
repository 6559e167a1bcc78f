"""Normalize free-text job titles to canonical roles.

Each title is first reduced to its role words: "Sr. Back-end Developers (Team X)" becomes
"backend engineer". Titles with the same words, in any order, map to the same role. A rare role is
then merged into a much more frequent one if dropping a single word makes them match. Each role is
named after its most frequent wording.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    get,
    initcap,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from hiringlake.functions.expressions import (
    nested_literal,
    first_match,
    let,
    coalesce_empty_array,
)
from hiringlake.functions.text import WORD_CHAR, fold_case_and_accents
from hiringlake.operators.graph import find_roots
from hiringlake.operators.joins import look_up
from hiringlake.session import materialize

NOT_A_TITLE = "Other"

OCCUPATIONS = (
    "administrator advocate analyst architect consultant designer director engineer lead manager "
    "owner researcher scientist specialist writer"
).split()

# Seniority levels, highest first. "Manager" only counts as a level alongside another occupation.
LEVELS = ("principal", "staff", "lead", "manager", "senior", "mid", "junior", "intern")

FILLER_WORDS = (
    "a an and contract for founding hybrid i ii iii iv level of onsite or remote the"
).split()

# Maps alternative spellings, abbreviations and plurals to their canonical forms.
SYNONYMS = {
    **{f"{occupation}s": occupation for occupation in OCCUPATIONS},
    **dict.fromkeys(
        ("dev", "devs", "developer", "developers", "eng", "ingenieur", "programmer"),
        "engineer",
    ),
    "admin": "administrator",
    "devrel": "developer advocate",
    "jr": "junior",
    "mgr": "manager",
    "ml": "machine learning",
    "pm": "product manager",
    "sde": "software engineer",
    "sr": "senior",
    "sre": "site reliability engineer",
    "swe": "software engineer",
    "sysadmin": "systems administrator",
}

# All single-word occupation names, including synonyms.
JOB_WORDS = [
    *OCCUPATIONS,
    *(
        word
        for word, canonical in SYNONYMS.items()
        if canonical.split()[-1] in OCCUPATIONS
    ),
]

ACRONYMS = ("ai", "api", "qa", "ui", "ux")


def canonical_roles(posts: DataFrame, rare_share: float = 0.2) -> DataFrame:
    """Map each distinct silver ``role`` to its ``canonical_role``, ``level`` and ``posts`` count.

    A role is merged into a broader one if it has at most ``rare_share`` of that role's post count.
    The threshold is relative, so the mapping does not depend on data volume. Header segments with
    no occupation, such as links, map to "Other".
    """
    titles = (
        posts.select(explode(array_distinct("roles")).alias("role"))
        .groupBy("role")
        .agg(count("*").alias("posts"))
        .withColumn("parts", _tokenize_title(col("role")))
        .withColumn("core", _extract_role_words(col("parts")))
    )
    titles = materialize(
        titles.select(
            "role",
            "posts",
            _extract_seniority(flatten("parts"), col("core")).alias("level"),
            array_join(transform("core", _capitalize_word), " ").alias("wording"),
            sort_array("core").alias("words"),
        )
    )
    canonical_names = _canonical_role_names(titles.dropna(subset="words"), rare_share)
    return look_up(titles, canonical_names, "words", ["role"], "left").select(
        "role",
        coalesce("name", lit(NOT_A_TITLE)).alias("canonical_role"),
        "level",
        "posts",
    )


def _canonical_role_names(titles: DataFrame, rare_share: float) -> DataFrame:
    """Return the canonical ``name`` for each set of ``words``."""
    roles = materialize(
        titles.groupBy("words", col("wording").alias("name"))
        .agg(F.sum("posts").alias("posts"))
        .groupBy("words")
        .agg(_most_frequent("name").alias("name"), F.sum("posts").alias("posts"))
    )
    parent_keys = transform("words", lambda word: array_remove("words", word))
    parent_edges = (
        roles.filter(size("words") > 2)
        .select(
            struct("words", "posts").alias("rare"), explode(parent_keys).alias("words")
        )
        .transform(look_up, roles, "words", spread_by=["rare"])
        .filter(col("rare.posts") / col("posts") <= rare_share)
        .groupBy(col("rare.words").alias("node"))
        .agg(_most_frequent("words").alias("parent"))
    )
    nodes = roles.select(col("words").alias("node")).join(parent_edges, "node", "left")
    roots = find_roots(nodes.withColumn("is_root", col("parent").isNull()))
    resolved_roles = look_up(
        roots, roles.withColumnRenamed("words", "root"), "root", ["node"]
    )
    return materialize(resolved_roles.select(col("node").alias("words"), "name"))


def _most_frequent(column: str) -> Column:
    return F.min(struct(-col("posts"), column))[column]


def _tokenize_title(title: Column) -> Column:
    """Remove URLs and bracketed text, then return the normalized tokens of each title part.

    Parts are delimited by commas, colons or semicolons.
    """
    text = regexp_replace(
        fold_case_and_accents(title), r"\S+://\S*|\([^)]*\)?|\[[^\]]*\]?", " "
    )
    normalized = regexp_replace(
        text, r"\b(front|back|full|dev)[ -](end|stack|ops)\b", "$1$2"
    )
    synonyms = nested_literal(SYNONYMS, "map<string, string>")

    def tokenize_part(part: Column) -> Column:
        words = regexp_extract_all(part, lit(f"{WORD_CHAR}+(?:'s|[+#]+)?"), 0)
        canonical_words = transform(words, lambda word: coalesce(synonyms[word], word))
        return array_distinct(split(array_join(canonical_words, " "), " "))

    return transform(split(normalized, "[,:;]"), tokenize_part)


def _extract_role_words(parts: Column) -> Column:
    """Return the words of the title part that best identifies the role, or null if none does.

    This is the second part of "Tech Lead, Mobile Engineer" and the first part of "Product Manager,
    Maps". "Lead" and "Manager" count as seniority levels unless there is no other occupation.
    """
    occupations = lit([word for word in OCCUPATIONS if word != "lead"])

    def extract_candidate(words: Column) -> Column:
        tokens = array_except(
            words, array_remove(lit([*LEVELS, *FILLER_WORDS]), "manager")
        )
        without_manager = array_remove(tokens, "manager")
        return first_match(
            [
                (arrays_overlap(without_manager, occupations), without_manager),
                (array_contains(words, "manager"), tokens),
                (array_contains(words, "lead"), array_append(without_manager, "lead")),
            ]
        )

    def select_best_candidate(candidates: Column) -> Column:
        with_occupation = F.filter(
            candidates, lambda words: arrays_overlap(words, occupations)
        )
        multi_word = F.filter(with_occupation, lambda words: size(words) > 1)
        return get(concat(multi_word, with_occupation, candidates), 0)

    return let(
        array_compact(transform(parts, extract_candidate)), select_best_candidate
    )


def _extract_seniority(words: Column, role_words: Column) -> Column:
    """The highest level named. The "Manager" of a "Product Manager" is the job and no level."""
    manager_count = size(words) - size(array_remove(words, "manager"))
    is_manager = manager_count > array_contains(
        coalesce_empty_array(role_words), "manager"
    ).cast("int")
    return first_match(
        (
            is_manager if level == "manager" else array_contains(words, level),
            level.title(),
        )
        for level in LEVELS
    )


def _capitalize_word(word: Column) -> Column:
    return when(word.isin(*ACRONYMS), upper(word)).otherwise(initcap(word))
