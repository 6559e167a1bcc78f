"""Term extraction, feature hashing and vectorization for posts."""

from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    transform,
    unwrap_udt,
    when,
)

from hiringlake.functions.expressions import coalesce_empty_array
from hiringlake.functions.text import before, tokens

# Number of hash buckets. Feature hashing bounds the model size without dropping any term.
NUM_HASH_FEATURES = 2**18
# Column holding the distinct hashed feature indices of a post's terms.
HASHED_COLUMN = "_slots"
# Effectively unlimited, so solvers stop only on reaching their convergence tolerance.
MAX_SOLVER_ITERATIONS = 2**31 - 1
# Added to every post so that even the smallest training set has a feature.
_CONSTANT_TOKEN = "*"


def text_terms() -> Column:
    """Extract all tokens from ``text``, plus a prefixed copy of those in its header line."""
    header = before(col("text"), "\n")
    return concat(
        _terms(header=_lower_tokens(header)),
        coalesce_empty_array(_lower_tokens(col("text"))),
    )


def profile_terms() -> Column:
    """Extract terms from a silver post's titles, seniority, work mode and technologies.

    Title tokens containing digits are excluded so pay amounts cannot leak into the features.
    """
    title_tokens = tokens(lower(array_join("roles", " ")))
    return _terms(
        title=F.filter(title_tokens, lambda token: ~token.rlike(r"\p{N}")),
        level=array(coalesce("seniority", lit(""))),
        mode=array("location"),
        tech=col("tech_stack"),
    )


def with_slots(posts: DataFrame, terms: Column) -> DataFrame:
    """Hash ``terms`` and add their distinct feature indices as ``HASHED_COLUMN``."""
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol=HASHED_COLUMN, numFeatures=NUM_HASH_FEATURES
    )
    hashed_posts = hashing_tf.transform(posts.withColumn("_terms", terms)).drop(
        "_terms"
    )
    return hashed_posts.withColumn(HASHED_COLUMN, unwrap_udt(HASHED_COLUMN)["indices"])


def with_active_features(
    hashed_posts: DataFrame, allowed_indices: list[int] | None = None
) -> DataFrame:
    """Add the vectorizer input ``used_slots``, optionally restricted to ``allowed_indices``."""
    indices = (
        col(HASHED_COLUMN)
        if allowed_indices is None
        else F.filter(HASHED_COLUMN, lambda index: index.isin(allowed_indices))
    )
    return hashed_posts.withColumn("used_slots", indices.cast("array<string>"))


def fit_vectorizer(
    examples: DataFrame, min_doc_freq: float = 1
) -> CountVectorizerModel:
    """Fit a vectorizer that converts ``used_slots`` to a binary ``features`` vector.

    Features in fewer than ``min_doc_freq`` examples cannot get a nonzero weight, so they are pruned
    to save solver work. Each of a post's indices takes one lookup, so the per-post cost is
    independent of the vocabulary size, which is at most ``NUM_HASH_FEATURES``.
    """
    doc_freqs = (
        examples.select(explode(HASHED_COLUMN).alias("slot")).groupBy("slot").count()
    )
    frequent_features = (
        doc_freqs.filter(col("count") >= min_doc_freq)
        .select(-col("count"), "slot")
        .collect()
    )
    vocabulary = [str(index) for _, index in sorted(frequent_features)]
    return CountVectorizerModel.from_vocabulary(
        vocabulary, "used_slots", "features", binary=True
    )


def _lower_tokens(text: Column) -> Column:
    """Lowercase and tokenize text, using a faster equivalent pattern for ASCII input."""
    is_ascii = octet_length(text) == length(text)
    ascii_tokens = regexp_extract_all(lower(text), lit(r"\w+"), 0)
    return when(is_ascii, ascii_tokens).otherwise(tokens(lower(text)))


def _terms(**terms_by_prefix: Column) -> Column:
    def add_prefix(prefix: str) -> Column:
        return transform(
            coalesce_empty_array(terms_by_prefix[prefix]),
            lambda term: concat(lit(f"{prefix}:"), term),
        )

    return concat(array(lit(_CONSTANT_TOKEN)), *map(add_prefix, terms_by_prefix))
