"""PII candidate span extraction and labeling functions for weak supervision.

A labeler votes 1 (PII), -1 (not PII) or 0 (abstain). All patterns run in linear time and without
recursion, so a very long word or number cannot stall a task or overflow its stack.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_overlap,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from hiringlake.functions.expressions import first_match, let
from hiringlake.llm.spans import matches

Labeler = Callable[[Column], Column]

_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_BRACKETED_HOST = rf" ?[\[(]at[\])] ?{_LABEL}(?:(?: ?[\[(]dot[\])] ?|\.){_LABEL})++"
_SPELLED_OUT_HOST = f" at {_LABEL}(?: dot {_LABEL})++"
_CAPITALIZED = r"\p{Lu}\p{Ll}++"

# Gazetteers.
_GIVEN_NAMES = """
    ahmed alice ana andrea anna anne antonio barbara carlos carmen charles chen claire daniel david
    elena elizabeth emily emma fatima francisco george hans helen isabel ivan james jane javier jean
    jennifer jessica john jose josé joseph juan julia karen klaus laura linda lucas lucia luis
    manuel maria marie martin mary michael michel mohammed monika nicolas olga olivia patricia paul
    peter pierre priya richard robert sarah sophie stefan susan thomas ursula wei william wolfgang
    yuki
"""
_SURNAMES = """
    anderson becker bernard brown davis doe dubois dupont durand fernandez fischer garcia gonzalez
    hernandez hoffmann ivanov jackson johnson jones khan kim kumar lee lopez martin martinez meyer
    miller moore moreau müller nguyen patel perez petit rodriguez rossi sanchez sato schmidt
    schneider silva singh smith suzuki taylor thompson wagner wang weber williams wilson zhang
"""
_NON_PERSON_WORDS = """
    agreement bank city college commons company conditions corporation court department foundation
    general group inc institute international licence license limited ltd national office policy
    public republic school service services society software states united university version
"""
_STREET_SUFFIXES = "Avenue|Boulevard|Court|Drive|Lane|Place|Road|Square|Street|Way"
_NAME_CUES = "Ask|Call|Contact|Dear|Dr|Email|Frau|Hello|Herr|Hi|Meet|Miss|Mme|Mr|Mrs|Ms|Prof|Thanks"
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk-|[ps]k_live_|xox[abp]-"
_CARD_PREFIXES = "^(?:4|5[1-5]|2[2-7]|3[04678]|6011|65)"
_EMAIL_TLDS = r"(?i)\b(?:com|org|net|edu|gov|io|de|es|fr|uk)$"

# Context keywords that indicate either a kind of PII or a likely false positive.
_EMAIL_CUES = "e-?mail|mail|contact|write to|reach"
_IP_CUES = "ip|host|client|logged in from|address"
_CARD_CUES = "card|visa|mastercard|amex|credit|debit"
_PHONE_CUES = "call|phone|tel|telephone|mobile|cell|fax"
_NEGATIVE_CUES = (
    "build|checksum|commit|doi|invoice|isbn|md5|order|part|serial|sha[0-9]*|sku|version"
)

# Rule-based kinds: any match that passes validation is PII.
BASE_PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Kinds scored by the classifier. At each word start, the first matching pattern is used.
ADDED_PATTERNS = {
    "spelled_email": rf"{_LOCAL}{{1,64}}+(?i:{_BRACKETED_HOST}|{_SPELLED_OUT_HOST})",
    "ipv6": r"(?:\p{XDigit}{1,4}+:){7}\p{XDigit}{1,4}+",
    "short_card": r"[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{4,5}+",
    "local_phone": r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "address": rf"[0-9]{{1,5}}+(?: {_CAPITALIZED}){{2,3}}+",
    "secret": rf"(?<!-)(?=[\w-]{{0,64}}[0-9]|{_KEY_PREFIXES})[\w-]{{8,}}+",
    "name": rf"(?=\p{{Lu}})(?!(?:{_NAME_CUES}) ){_CAPITALIZED}(?: {_CAPITALIZED}){{1,2}}+",
}

# Matches a word start. The first two lookarounds are the cheapest and reject nearly all ordinary
# prose: they skip mid-word positions and lowercase words not followed by a spelled-out "at".
_WORD_START = r"(?<![a-z])(?![a-z]++[,.]?+\s(?![\[(]|(?i:at) ))(?<![\p{L}\p{N}_])"

KINDS = (*BASE_PATTERNS, *ADDED_PATTERNS)


def candidates(text: Column) -> Column:
    """Return the :func:`~hiringlake.llm.spans.matches` of all patterns, tagged with ``kind``."""

    def extract_spans(pattern: str, get_kind: Callable[[Column], Column]) -> Column:
        return transform(
            matches(text, pattern), lambda span: span.withField("kind", get_kind(span))
        )

    def extract_base_spans(kind: str) -> Column:
        spans = extract_spans(BASE_PATTERNS[kind], lambda _: lit(kind))
        required_char = {"email": "@", "phone": "+"}.get(kind)
        return (
            when(text.contains(required_char), spans).otherwise(array())
            if required_char
            else spans
        )

    def infer_added_kind(span: Column) -> Column:
        return first_match(
            (span["value"].rlike(f"^{pattern}$"), kind)
            for kind, pattern in ADDED_PATTERNS.items()
        )

    added_pattern = (
        rf"{_WORD_START}(?:{'|'.join(ADDED_PATTERNS.values())})(?![\p{{L}}\p{{N}}])"
    )
    return concat(
        *map(extract_base_spans, BASE_PATTERNS),
        extract_spans(added_pattern, infer_added_kind),
    )


def is_well_formed(span: Column) -> Column:
    """Return whether a span is valid for its kind, or null if the kind has no format check."""
    value = span["value"]
    digits = regexp_replace(value, "[^0-9]", "")
    return _by_kind(
        span,
        {
            "email spelled_email ipv6": lit(True),
            "ip": forall(
                split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
            ),
            "card": length(digits).between(16, 19) & _passes_luhn(digits),
            "short_card": _passes_luhn(digits),
            "phone": length(digits).between(8, 15),
            "local_phone": digits.rlike("^[2-9]..[2-9]"),
            "national_id": value.rlike("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        },
    )


def _by_kind(span: Column, cases: Mapping[str, Column]) -> Column:
    return first_match(
        (span["kind"].isin(kinds.split()), case) for kinds, case in cases.items()
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(character: Column, position: Column) -> Column:
        digit = F.ascii(character) - ord("0")
        return digit + position % 2 * (digit + (digit > 4).cast("int"))

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _vote(condition: Column, vote: int) -> Column:
    return when(condition, vote).otherwise(0)


def _name_in_gazetteer(span: Column, gazetteer: str) -> Column:
    words = split(lower(span["value"]), " ")
    return (span["kind"] == "name") & arrays_overlap(
        words, split(lit(gazetteer), r"\s+")
    )


def _follows_cue(span: Column, cues: str) -> Column:
    """Return whether a cue precedes the span with at most two words in between."""
    gap_pattern = r"(?:\P{L}++\p{L}++){0,2}\P{L}*+"
    return span["before"].rlike(rf"(?i)(?<!\p{{L}})(?:{cues}){gap_pattern}$")


def _label_by_format(span: Column) -> Column:
    return let(
        is_well_formed(span), lambda is_valid: _vote(is_valid, 1) + _vote(~is_valid, -1)
    )


def _label_placeholder(span: Column) -> Column:
    return _vote(span["value"].rlike(r"(?i)(\w)\1{5}|12345678|^(\S++) \2(?: |$)"), -1)


def _label_known_value(span: Column) -> Column:
    value = span["value"]
    value_checks = {
        "email spelled_email": value.rlike(_EMAIL_TLDS),
        "card short_card": value.rlike(_CARD_PREFIXES) & (length(value) > 12),
        "address": value.rlike(f" (?:{_STREET_SUFFIXES})$"),
        "secret": value.rlike(f"^(?:{_KEY_PREFIXES}).{{16}}"),
        "name": _name_in_gazetteer(span, _GIVEN_NAMES),
    }
    return _vote(_by_kind(span, value_checks), 1)


def _label_by_cue(span: Column) -> Column:
    cue_checks = {
        "email spelled_email": _follows_cue(span, _EMAIL_CUES),
        "ip ipv6": _follows_cue(span, _IP_CUES),
        "card short_card": _follows_cue(span, _CARD_CUES),
        "phone local_phone": _follows_cue(span, _PHONE_CUES),
        "national_id": _follows_cue(span, "ssn|social security|national id"),
        "address": _follows_cue(span, "address|lives? at|ship to"),
        "secret": _follows_cue(span, "password|passwd|secret|token|api.?key|bearer"),
        "name": span["before"].rlike(
            rf"\b(?:{_NAME_CUES}|name is|[Nn]ame:|signed by)\.? $"
        ),
    }
    return _vote(_by_kind(span, cue_checks), 1)


LABELERS: Mapping[str, Labeler] = {
    "regex_form": _label_by_format,
    "regex_placeholder": _label_placeholder,
    "gazetteer_value": _label_known_value,
    "gazetteer_surname": lambda span: _vote(_name_in_gazetteer(span, _SURNAMES), 1),
    "gazetteer_impersonal": lambda span: _vote(
        _name_in_gazetteer(span, _NON_PERSON_WORDS), -1
    ),
    "context_cue": _label_by_cue,
    "context_counter_cue": lambda span: _vote(_follows_cue(span, _NEGATIVE_CUES), -1),
}
