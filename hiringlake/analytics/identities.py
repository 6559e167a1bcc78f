"""Entity resolution: map company name variants to one canonical employer.

1. Re-extract the name from the post's first line, including from sentences such as
   "At Acme we need ..." that the header rules cannot parse.
2. Normalize the name to a key by removing case, accents, punctuation and legal suffixes.
3. Link keys that are one typo apart, but only if they share a blocking key (author or linked site),
   since similar names are often different employers. An author or site whose keys still form many
   clusters afterwards is treated as an agency and contributes no links.
4. Assign posts without a name to the employer of their site or author, if it has exactly one.

Fuzzy matching uses deletion variants to avoid pairwise comparison: keys one typo apart are equal
after deleting at most one character from each. Keys sharing a variant link to the group's minimum.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    length,
    lit,
    min_by,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from hiringlake.analytics.employers import MAX_EMPLOYERS_PER_AUTHOR
from hiringlake.analytics.titles import JOB_WORDS
from hiringlake.functions.expressions import first_match
from hiringlake.functions.text import (
    NON_WORD_CHAR,
    SPACE,
    WORD_CHAR,
    before,
    fold_case_and_accents,
    strip,
)
from hiringlake.operators.graph import connected_components
from hiringlake.operators.joins import look_up
from hiringlake.session import materialize

LEGAL_FORMS = (
    "ab ag bv co company corp corporation gmbh inc incorporated limited llc llp ltd oy plc pty sa"
).split()

# A leading segment ending in a job word and optional qualifier, e.g. "Data Engineer (Maps) | Acme".
_LEADING_TITLE = (
    rf"(?iu)^[^|,(]*\b(?:{'|'.join(JOB_WORDS)}|intern)(?: ?[,(-][^|]*)? ?\|"
)

# Minimum share of a company value's posts that one employer needs for the value to resolve to it.
_MIN_DOMINANT_SHARE = 0.8

_NAME = r"([^|—–(]+?)"
_NAME_PATTERNS = (
    rf"(?i)^(?:at|join|we are|we['’]re) {_NAME}(?:[,:(]| we\b| and (?:we|are|need|want)\b)",
    rf"(?i)^{_NAME} (?:is|are) (?:hiring|looking|seeking)\b",
    rf"^{_NAME}(?:[|—–(]| - )",
)


def resolve_companies(posts: DataFrame) -> DataFrame:
    """Map each distinct ``company`` value in the silver posts to its canonical employer.

    ``match`` is the match type: "exact", "normalized", "typo", "recovered" from the text or
    "inferred" from a site or author. If several apply, the most confident is used. The employer is
    null for "unresolved" values and for "ambiguous" ones such as "[UNKNOWN]We are". Use
    :func:`with_employer` to resolve ambiguous values per post.
    """
    mentions = _count_mentions(_with_name(posts))
    match_type = first_match(
        [
            (col("employer").isNull(), "unresolved"),
            (col("key").isNull(), "inferred"),
            (col("company") == col("employer"), "exact"),
            (col("company") != col("name"), "recovered"),
            (col("key") == col("employer_id"), "normalized"),
        ],
        "typo",
    )
    match_rank = array_position(
        lit(["exact", "normalized", "typo", "recovered", "inferred"]), match_type
    )
    top_match = F.max(struct("posts", "employer_id", "employer", "match"))
    total_posts = F.sum("posts")
    is_dominant = top_match["posts"] >= _MIN_DOMINANT_SHARE * total_posts
    return (
        _resolve_employers(mentions, mentions, spread_by=["company", "author", "site"])
        .groupBy("company", "employer_id", "employer")
        .agg(
            min_by(match_type, match_rank).alias("match"), F.sum("count").alias("posts")
        )
        .groupBy("company")
        .agg(
            *(
                when(is_dominant, top_match[name]).alias(name)
                for name in ("employer_id", "employer")
            ),
            when(is_dominant, top_match["match"]).otherwise("ambiguous").alias("match"),
            total_posts.alias("posts"),
        )
    )


def with_employer(posts: DataFrame) -> DataFrame:
    """Add ``employer_id`` and ``employer`` to each silver post."""
    parsed_posts = _with_name(posts)
    resolved = _resolve_employers(
        parsed_posts, _count_mentions(parsed_posts), spread_by=["id", "run_date"]
    )
    return resolved.select(*posts.columns, "employer_id", "employer")


def _with_name(posts: DataFrame) -> DataFrame:
    """Add the extracted company ``name``, its normalized ``key`` and the first linked ``site``."""
    first_line = regexp_replace(before(strip(col("text")), "\n"), f"{SPACE}+", " ")
    candidates = (
        trim(regexp_extract("header", pattern, 1)) for pattern in _NAME_PATTERNS
    )
    site = regexp_extract("text_clean", r"://(?:www\.)?([^/\s]+)", 1)
    return (
        posts.withColumns(
            {"header": regexp_replace(first_line, _LEADING_TITLE, ""), "site": site}
        )
        .withColumn("name", get(array_remove(array(*candidates), ""), 0))
        .withColumn("key", nullif(_normalize_name_key(col("name")), lit("")))
    )


def _normalize_name_key(name: Column) -> Column:
    normalized = replace(fold_case_and_accents(name), lit("&"), lit(" and "))
    legal_suffix = rf"{NON_WORD_CHAR}++(?:{'|'.join(LEGAL_FORMS)})(?!{WORD_CHAR})"
    trailing_suffixes = rf"(?<!{NON_WORD_CHAR})(?:{legal_suffix})++\.?\z"
    return regexp_replace(normalized, f"^the |{trailing_suffixes}|{NON_WORD_CHAR}", "")


def _blocking_keys() -> list[Column]:
    """Return site and author keys, prefixed to avoid collisions with each other or a name key."""
    return [
        when(col(column) != "", concat(lit(f"{column}:"), column))
        for column in ("site", "author")
    ]


def _count_mentions(parsed_posts: DataFrame) -> DataFrame:
    return materialize(
        parsed_posts.groupBy("company", "name", "key", "author", "site").count()
    )


def _resolve_employers(
    df: DataFrame, mentions: DataFrame, spread_by: list[str]
) -> DataFrame:
    """Look up each row's employer by the first available of its name key, site and author."""
    named_mentions = mentions.dropna(subset="key")
    blocks = named_mentions.select(
        "key", explode(array(*_blocking_keys())).alias("clue")
    ).dropna()
    blocks = materialize(blocks.distinct())
    employer_by_key = _canonical_employers(named_mentions, _find_typo_pairs(blocks))
    employer = struct("employer_id", "employer")
    employer_by_block = (
        look_up(blocks, employer_by_key, "key", spread_by=["clue"])
        .groupBy("clue")
        .agg(F.min(employer).alias("least"), F.max(employer).alias("greatest"))
        .filter(col("least") == col("greatest"))
        .select("clue", "least.*")
    )
    employer_lookup = materialize(
        employer_by_key.union(employer_by_block).withColumnRenamed("key", "handle")
    )
    with_join_key = df.withColumn("handle", coalesce("key", *_blocking_keys()))
    return look_up(with_join_key, employer_lookup, "handle", spread_by, "left")


def _canonical_employers(mentions: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each name ``key`` to the most frequent spelling in its cluster and that spelling's key."""
    components = connected_components(edges).toDF("key", "component")
    spellings = mentions.groupBy("key", "name").agg(F.sum("count").alias("posts"))
    spellings = materialize(
        look_up(spellings, components, "key", ["name"], "left").withColumn(
            "component", coalesce("component", "key")
        )
    )
    # Break frequency ties by the longer key, since the spelling missing a letter is likelier a typo.
    best = F.min(struct(-col("posts"), -length("key"), length("name"), "name", "key"))
    canonical_names = spellings.groupBy("component").agg(
        best["key"].alias("employer_id"), best["name"].alias("employer")
    )
    keys = spellings.select("key", "component").distinct()
    return materialize(
        look_up(keys, canonical_names, "component", ["key"]).drop("component")
    )


def _find_typo_pairs(blocks: DataFrame) -> DataFrame:
    """Return pairs of name keys connected by typos within a block, excluding agency blocks."""
    block_sizes = materialize(blocks.groupBy("clue").count().filter("count > 1"))
    nodes = look_up(blocks, block_sizes, "clue", ["key"]).withColumn(
        "node", xxhash64("clue", "key")
    )
    variants = materialize(_hash_deletion_variants(nodes))
    buckets = variants.groupBy("variant").agg(
        F.min("node").alias("least"), F.max("node").alias("greatest")
    )
    edges = look_up(
        variants, materialize(buckets.filter("least < greatest")), "variant", ["node"]
    )
    merged = nodes.join(connected_components(edges.select("node", "least")), "node")
    root_keys = nodes.select(col("node").alias("component"), col("key").alias("least"))
    merged = materialize(look_up(merged, root_keys, "component", ["node"]))
    # Agencies and job boards serve many employers, so sharing one is not evidence of a match.
    merge_counts = merged.groupBy("clue", "count").agg(count("*").alias("merged"))
    valid_blocks = merge_counts.filter(
        col("count") - col("merged") <= MAX_EMPLOYERS_PER_AUTHOR
    )
    return look_up(merged, materialize(valid_blocks), "clue", ["key"]).select(
        "key", "least"
    )


def _hash_deletion_variants(nodes: DataFrame) -> DataFrame:
    """Hash each node's name key and its single-character deletions, per block, in linear time.

    Each character is hashed with its position. Characters after the deleted one shift left by one.
    """

    def hash_char(position: Column) -> Column:
        return when(
            col("letter") != " ", xxhash64("clue", position, "letter")
        ).otherwise(0)

    char_hash = hash_char(col("place"))
    shifted_hash = hash_char(col("place") - 1)
    window = Window.partitionBy("node")
    prefix_xor = bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(
        window.orderBy("place")
    )
    variant = (
        prefix_xor.bitwiseXOR(char_hash)
        .bitwiseXOR(bit_xor(shifted_hash).over(window))
        .alias("variant")
    )
    chars = posexplode(split(concat("key", lit(" ")), "")).alias("place", "letter")
    return (
        nodes.repartition("node").select("node", "clue", chars).select("node", variant)
    )
