import json
import random

from hiringlake.functions.strict_json import (
    CORRUPT_RECORD_FIELD,
    parse_object,
    parse_records,
)
from tests.samples import evaluate


def damaged(document: str, count: int = 4000) -> list[str]:
    """Generate fuzzed variants of a document using random insertions, deletions and truncations."""
    rng = random.Random(0)
    tokens = [
        *"{}[],:\"'\\ \n\x0b\x01x0-.",
        "null",
        "NaN",
        "{}",
        "]}",
        "/**/",
        "\ufeff",
        "",
        "",
    ]
    texts = []
    for _ in range(count):
        text = document
        for _ in range(rng.randrange(3)):
            pos = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
            text = (
                text[:pos]
                + rng.choice(tokens)
                + text[pos + rng.choice([0, 0, 1, 99]) :]
            )
        texts.append(text)
    return texts + [
        f"{document},{document}",
        f'{document},"x"] and more',
        f"{document}]",
        "null",
    ]


def parse_strict_json(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def test_parse_object_validation_matches_json_standard(spark):
    texts = damaged('{"a": "x\\n\\u00e9", "b": [1.5, {"c": true}], "d": null}')
    accepted = evaluate(
        spark, lambda text: parse_object(text, "a string").isNotNull(), texts
    )
    assert dict(zip(texts, accepted)) == {
        text: isinstance(parse_strict_json(text), dict) for text in texts
    }


def test_parse_records_returns_all_records_or_null(spark):
    def count_records(text):
        value = parse_strict_json(text)
        is_object_array = isinstance(value, list) and all(
            isinstance(item, dict) for item in value
        )
        return len(value) if is_object_array else None

    texts = damaged('[{"a": "x\\t"}, {"a": 5, "b": [{}]}]') + [
        "[]",
        "[null]",
        "[[]]",
        '[""]',
        "{}",
    ]
    records = evaluate(spark, lambda text: parse_records(text, "a string"), texts)
    counts = [None if parsed is None else len(parsed) for parsed in records]
    assert dict(zip(texts, counts)) == {text: count_records(text) for text in texts}


def test_type_mismatch_nulls_only_the_affected_field(spark):
    texts = [
        '{"n": 1, "a": "x"}',
        '{"n": "one", "a": "x"}',
        '{"n": "one", "a": "x"} and more',
    ]
    schema = "n int, a string"
    valid, mismatched, malformed = evaluate(
        spark, lambda text: parse_object(text, schema), texts
    )
    assert valid.asDict() == {"n": 1, "a": "x", CORRUPT_RECORD_FIELD: None}
    assert mismatched.asDict() == {"n": None, "a": "x", CORRUPT_RECORD_FIELD: texts[1]}
    assert malformed is None
    arrays = [f"[{text}]" for text in texts]
    records = evaluate(spark, lambda text: parse_records(text, schema), arrays)
    assert records == [[(1, "x")], [(None, "x")], None]
