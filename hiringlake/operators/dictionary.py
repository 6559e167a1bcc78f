"""Build the technology dictionary and match its aliases in posts.

Testing every alias against every post is O(posts * aliases). Instead, each alias is indexed by its
longest token (its anchor). Each post is tokenized once, and only aliases anchored on those tokens
become candidates. Single-word aliases need no further check; aliases containing punctuation or
spaces are verified against the text.
"""

from collections import defaultdict
from enum import Enum
from functools import cache, cached_property
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    instr,
    length,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_like,
    sort_array,
    struct,
    substr,
    transform,
    uuid,
    when,
)

from hiringlake.functions.expressions import nested_literal
from hiringlake.functions.text import NON_WORD_CHAR, WORD_CHAR, escape_regex, tokens
from hiringlake.operators.frames import with_column_once
from hiringlake.operators.joins import fits_broadcast, look_up
from hiringlake.session import materialize

MAX_INLINE_ALIASES_KEY = "spark.hiringlake.inlineAliases"
DEFAULT_MAX_INLINE_ALIASES = 2_000

_CANDIDATES_SCHEMA = "array<struct<alias string, standard_name string, category string, is_word boolean>>"
# Sentinel anchor for aliases with no tokens, such as "++". Appended to every post's tokens.
_NO_ANCHOR = ""


class Boundary(Enum):
    """Boundary rule that an alias must satisfy to match."""

    WORD = "word"
    """Require a word boundary at both ends: "c++" matches "c++17" but not "c++ dev"."""

    TOKEN = "token"
    """Disallow adjacent word characters: "c++" matches "c++ dev" but not "c++17"."""


def build_alias_map(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by lowercased alias, keeping the last entry for each."""
    definition = struct("standard_name", "category", "is_verified")
    return (
        entries.filter((col("name_stack") != "") & (col("standard_name") != ""))
        .groupBy(lower("name_stack").alias("alias"))
        .agg(
            max_by(definition, "entry_no").alias("meaning"), count("*").alias("entries")
        )
        .select("alias", "meaning.*", "entries")
    )


def standard_names(matches: Column) -> Column:
    """Return the sorted, distinct standard names in an array of matches."""
    return sort_array(array_distinct(matches["standard_name"]))


@cache
def confirmed(boundary: Boundary) -> Column:
    """Filter the ``candidates`` from :meth:`AliasMatcher.with_candidates` to actual matches."""
    return F.filter("candidates", lambda candidate: _matches_alias(candidate, boundary))


class AliasMatcher:
    """Matches an alias map against the ``text_clean`` (lowercased text) column of posts.

    Dictionaries with up to ``spark.hiringlake.inlineAliases`` aliases are inlined as a literal to
    avoid a shuffle. Larger ones are joined on the anchor token, with the same result.
    """

    def __init__(self, alias_map: DataFrame, boundary: Boundary = Boundary.WORD):
        anchor = coalesce(_longest_token(col("alias")), lit(_NO_ANCHOR))
        is_word = (anchor == col("alias")).alias("is_word")
        candidate = struct("alias", "standard_name", "category", is_word)
        self._anchored = alias_map.select(
            anchor.alias("anchor"), candidate.alias("candidate")
        )
        self._boundary = boundary

    @classmethod
    def from_entries(
        cls, entries: DataFrame, boundary: Boundary = Boundary.WORD
    ) -> Self:
        """Create a matcher from raw dictionary entries using :func:`build_alias_map`."""
        return cls(build_alias_map(entries), boundary)

    @property
    def needs_shuffle(self) -> bool:
        """Whether tagging requires a shuffle because the dictionary is too large to inline."""
        return self._by_anchor is None

    def tag(self, posts: DataFrame, output_col: str = "tech_stack") -> DataFrame:
        """Add a sorted array of the technologies that each post mentions."""
        tech_names = standard_names(confirmed(self._boundary))
        return with_column_once(
            self.with_candidates(posts), output_col, tech_names
        ).drop("candidates")

    def with_matches(self, posts: DataFrame) -> DataFrame:
        """Add ``matches``: distinct matched aliases with ``standard_name`` and ``category``."""
        matches = confirmed(self._boundary)
        return with_column_once(self.with_candidates(posts), "matches", matches).drop(
            "candidates"
        )

    def mentions(self, posts: DataFrame) -> DataFrame:
        """Return one row per post and match. Accepts batch or streaming posts with an ``id``."""
        # A direct join avoids regrouping by post, but duplicates the text for every token.
        # That is free in a broadcast join, and it avoids a Python UDF for streaming input.
        if self.needs_shuffle and (posts.isStreaming or fits_broadcast(self._table)):
            pairs = self._pair_on_anchors(posts, spread_by="id")
        else:
            candidates = self.with_candidates(posts)
            pairs = candidates.withColumn("candidate", explode_outer("candidates"))
        return pairs.filter(_matches_alias(col("candidate"), self._boundary)).select(
            *posts.columns,
            "candidate.alias",
            "candidate.standard_name",
            "candidate.category",
        )

    def with_candidates(self, posts: DataFrame) -> DataFrame:
        """Add ``candidates``: the aliases whose anchor is a token of the post. Never null."""
        if not self.needs_shuffle:
            return self._probe(posts)
        return self._join_stream(posts) if posts.isStreaming else self._join(posts)

    @cached_property
    def _table(self) -> DataFrame:
        return materialize(self._anchored)

    @cached_property
    def _by_anchor(self) -> dict[str, list[dict]] | None:
        """Candidates indexed by anchor, or None if they exceed the inline limit."""
        conf = self._anchored.sparkSession.conf
        limit = int(conf.get(MAX_INLINE_ALIASES_KEY, str(DEFAULT_MAX_INLINE_ALIASES)))
        rows = self._anchored.take(limit + 1)
        if len(rows) > limit:
            return None
        by_anchor = defaultdict(list, {_NO_ANCHOR: []})
        for anchor, candidate in rows:
            by_anchor[anchor].append(candidate.asDict())
        return by_anchor

    def _probe(self, posts: DataFrame) -> DataFrame:
        by_anchor = nested_literal(
            self._by_anchor, f"map<string, {_CANDIDATES_SCHEMA}>"
        )
        # Anchors contain only word characters, so they need no SQL escaping.
        in_list = ", ".join(f"'{anchor}'" for anchor in self._by_anchor)
        anchors = array_distinct(
            expr(f"filter(_tokens, token -> token IN ({in_list}))")
        )
        candidates = flatten(transform(anchors, lambda anchor: by_anchor[anchor]))
        tokenized = posts.withColumn("_tokens", _post_tokens())
        return tokenized.select(*posts.columns, candidates.alias("candidates"))

    def _join(self, posts: DataFrame) -> DataFrame:
        # Row IDs are only stable once materialized. They are unique, so the join key has no skew.
        indexed = materialize(posts.withColumn("_row", monotonically_increasing_id()))
        post_candidates = (
            self._pair_on_anchors(indexed, spread_by="_row")
            .groupBy("_row")
            .agg(collect_list("candidate").alias("candidates"))
        )
        candidates = coalesce(
            "candidates", nested_literal([], _CANDIDATES_SCHEMA)
        ).alias("candidates")
        return indexed.join(post_candidates, "_row", "left").select(
            *posts.columns, candidates
        )

    def _join_stream(self, posts: DataFrame) -> DataFrame:
        """Streaming variant of :meth:`_join`. Uses a grouped map to avoid stateful aggregation."""

        def collect_candidates(pairs: pa.Table) -> pa.Table:
            non_null = pairs["candidate"].combine_chunks().drop_null()
            candidates = pa.ListArray.from_arrays([0, len(non_null)], non_null)
            return pa.table(
                {"post": pairs["post"].drop_null()[:1], "candidates": candidates}
            )

        pairs = self._pair_on_anchors(posts.withColumn("_row", uuid()), "_row", "left")
        post = when(col("anchor") == _NO_ANCHOR, struct(*posts.columns)).alias("post")
        pairs = pairs.select("_row", post, "candidate")
        schema = pairs.select("post", array("candidate").alias("candidates")).schema
        return (
            pairs.groupBy("_row")
            .applyInArrow(collect_candidates, schema)
            .select("post.*", "candidates")
        )

    def _pair_on_anchors(
        self, posts: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        post_tokens = posts.withColumn(
            "anchor", explode(array_distinct(_post_tokens()))
        )
        return look_up(post_tokens, self._table, "anchor", [spread_by], how)


def _longest_token(alias: Column) -> Column:
    with_lengths = transform(
        tokens(alias), lambda token: struct(length(token), token.alias("text"))
    )
    return array_max(with_lengths)["text"]


def _post_tokens() -> Column:
    return array_append(tokens(coalesce("text_clean", lit(""))), _NO_ANCHOR)


def _matches_alias(candidate: Column, boundary: Boundary) -> Column:
    text = col("text_clean")
    alias = candidate["alias"]
    # Start the regex search one character before the first occurrence of the alias.
    search_text = substr(concat(lit(" "), text, lit(" ")), instr(text, alias))
    is_delimited = regexp_like(search_text, _boundary_pattern(alias, boundary))
    return candidate["is_word"] | (text.contains(alias) & is_delimited)


def _boundary_pattern(alias: Column, boundary: Boundary) -> Column:
    """Build a regex that matches the alias and one boundary character on each side."""

    def boundary_char_class(edge_pattern: str) -> Column:
        if boundary is Boundary.TOKEN:
            return lit(NON_WORD_CHAR)
        return when(alias.rlike(edge_pattern), WORD_CHAR).otherwise(NON_WORD_CHAR)

    return concat(
        boundary_char_class(f"^{NON_WORD_CHAR}"),
        escape_regex(alias),
        boundary_char_class(rf"{NON_WORD_CHAR}\z"),
    )
