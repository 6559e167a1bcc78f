"""Rule-based extraction of a post's company, work mode, roles, seniority and pay.

A typical post starts with a header such as ``Company | Role | Location | Work mode | Pay``. The
rules are deliberately literal so that every extracted value can be traced to the source text.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from hiringlake.functions.expressions import first_match, let, coalesce_empty_array
from hiringlake.functions.text import (
    NON_WORD_CHAR,
    WORD_CHAR,
    before,
    contains_any,
    strip,
    words,
)

UNKNOWN_COMPANY = "Unknown"
GUESSED_COMPANY = "[UNKNOWN]"
NO_WORK_MODE = "Not Mentioned"
DEFAULT_SENIORITY = "Mid"

# Delimiters that end the company name, in order of precedence.
COMPANY_SEPARATORS = ("|", "—", " - ")

# Work modes and their matching substrings, in order of precedence.
WORK_MODES = {
    "Onsite": ("on-site", "onsite", "in-office", "in office", "in-person"),
    "Hybrid": ("hybrid",),
    "Remote": ("remote", "anywhere", "wfh"),
}

# Whole words that mark a header segment as a job title.
ROLE_WORDS = (
    "architect",
    "developer",
    "developers",
    "devrel",
    "engineer",
    "engineers",
    "lead",
    "manager",
    "product",
    "senior",
    "staff",
    "swe",
)

# Seniority levels and their matching substrings, in order of precedence.
SENIORITY_LEVELS = {
    "Principal": ("principal",),
    "Staff": ("staff",),
    "Lead": ("lead",),
    "Manager": ("manager",),
    "Senior": ("senior", "sr"),
    "Junior": ("junior", "jr"),
    "Intern": ("intern",),
}

# Matches ranges like "$120-160k". Groups: currency symbol, then thousands and units of each amount.
_PAY_RANGE = (
    r"([$€£])(\d{2,3})(?:[kK]|,(\d{3}))?"
    r" *(?:-|–|to) *"
    r"\1?(\d{2,3})(?:[kK]|,(\d{3}))(?![A-Za-z0-9])"
)


def company(text: Column) -> Column:
    """Extract the company name before the header separator, dropping any parenthetical suffix.

    If there is no separator, use the lowercased text after a leading "At ". Otherwise fall back to
    the first two words, prefixed with ``GUESSED_COMPANY``.
    """
    name = first_match(
        (text.contains(sep), before(text, sep)) for sep in COMPANY_SEPARATORS
    )
    first_words = array_join(F.slice(words(before(text, "\n")), 1, 2), " ")
    return coalesce(
        strip(before(name, "(")),
        when(text.rlike("^[Aa][Tt] "), strip(substr(lower(text), lit(4)))),
        when(first_words != "", concat(lit(GUESSED_COMPANY), first_words)),
        lit(UNKNOWN_COMPANY),
    )


def is_named(name: Column) -> Column:
    """Check whether a :func:`company` value is an employer name, not a placeholder or guess."""
    return ~name.rlike(rf"^(?:\z|{UNKNOWN_COMPANY}\z|\Q{GUESSED_COMPANY}\E)")


def work_mode(
    lowered: Column, modes: Mapping[str, Sequence[str]] = WORK_MODES
) -> Column:
    """Return the highest-precedence work mode in the lowercased text. Negation is not handled."""
    return _first_matching_label(lowered, modes, NO_WORK_MODE)


def roles(text: Column, role_words: Sequence[str] = ROLE_WORDS) -> Column:
    """Extract job titles, in order, from the header segments after the company. Never null."""
    keyword_pattern = "|".join(rf"\Q{word}\E" for word in role_words)
    title_pattern = f"(?:^|{NON_WORD_CHAR})(?:{keyword_pattern})(?!{WORD_CHAR})"

    def is_title(segment: Column, index: Column) -> Column:
        is_link = strip(segment).startswith("http")
        return (index > 0) & lower(segment).rlike(title_pattern) & ~is_link

    segments = F.filter(split(before(text, "\n"), r"\|"), is_title)
    titles = transform(segments, lambda segment: strip(before(segment, " - ")))
    return coalesce_empty_array(array_remove(titles, ""))


def seniority(
    titles: Column, levels: Mapping[str, Sequence[str]] = SENIORITY_LEVELS
) -> Column:
    """Return the highest-precedence seniority level in the titles; null if there are no titles."""
    return let(
        lower(array_join(titles, " ")),
        lambda joined: when(
            joined != "", _first_matching_label(joined, levels, DEFAULT_SENIORITY)
        ),
    )


def pay_range(text: Column) -> Column:
    """Extract the first pay range as a struct of ``currency``, ``salary_min`` and ``salary_max``.

    Return null if there is no match. Single amounts and hourly rates are not treated as ranges.
    """

    def parse_range(matched_text: Column) -> Column:
        def parse_group(group: int) -> Column:
            return lpad(regexp_extract(matched_text, _PAY_RANGE, group), 3, "0").cast(
                "bigint"
            )

        first = parse_group(2) * 1000 + parse_group(3)
        second = parse_group(4) * 1000 + parse_group(5)
        return when(
            matched_text != "",
            struct(
                substring(matched_text, 1, 1).alias("currency"),
                least(first, second).alias("salary_min"),
                greatest(first, second).alias("salary_max"),
            ),
        )

    return let(regexp_extract(text, _PAY_RANGE, 0), parse_range)


def pay_midpoint(pay: Column) -> Column:
    """Return the midpoint of a :func:`pay_range`."""
    return (pay["salary_min"] + pay["salary_max"]) / 2


def _first_matching_label(
    lowered: Column, rules: Mapping[str, Sequence[str]], default: str
) -> Column:
    cases = (
        (contains_any(lowered, substrings), label)
        for label, substrings in rules.items()
    )
    return first_match(cases, default)
