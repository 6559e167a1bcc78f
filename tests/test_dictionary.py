import json
import random

import pytest

from hiringlake.operators.dictionary import Boundary, build_alias_map
from hiringlake.plans.layers import publish_dictionary
from hiringlake.sources.dictionary_file import read_dictionary_file
from tests.samples import dictionary, collect_rows, table


def collect_tech_stacks(spark, matcher, texts) -> list[list[str]]:
    posts = table(spark, "id int, text_clean string", enumerate(texts))
    tagged = matcher.tag(posts).select("id", "tech_stack")
    return [stack for _, stack in sorted(tagged.collect())]


def alias_occurs(alias: str, text: str, boundary: Boundary) -> bool:
    """Check every offset in ``text`` for a match of ``alias`` that satisfies ``boundary``."""
    is_word = [False, *(char.isalnum() or char == "_" for char in text), False]
    for start in range(len(text)):
        end = start + len(alias)
        if text[start:end] != alias:
            continue
        if boundary is Boundary.TOKEN and not (is_word[start] or is_word[end + 1]):
            return True
        at_boundaries = (
            is_word[start] != is_word[start + 1] and is_word[end] != is_word[end + 1]
        )
        if boundary is Boundary.WORD and at_boundaries:
            return True
    return False


def test_tags_texts_with_expected_technologies(spark, either_size):
    cases = {
        None: [],
        "postgres and postgresql": ["PostgreSQL"],
        "nodexjs go_lang send a résumé spring boot": [],
        "c++ and c# roles": ["C"],
        "c++17": ["C", "C++"],
        "asp.net": [".NET"],
        "react native": ["React", "React Native"],
        "go to our r&d page": ["Go", "R"],
        "word " * 50_000 + "node.js": ["Node.js"],
    }
    assert collect_tech_stacks(spark, dictionary(spark), cases) == list(cases.values())


@pytest.mark.parametrize("boundary", Boundary)
def test_random_aliases_match_brute_force_search(spark, either_size, boundary):
    rng = random.Random(0)
    alphabet = "aaab   .+\\'_é²𝐚🚀\u0301\n(e"

    def generate_text(max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    aliases = {generate_text(4) for _ in range(300)} | {"a.a", "\\e"}
    texts = [generate_text(25) for _ in range(500)] + ["ba.a.a"]
    expected = [
        sorted(a for a in aliases if alias_occurs(a, post, boundary)) for post in texts
    ]
    matcher = dictionary(spark, {alias: alias for alias in aliases}, boundary)
    assert collect_tech_stacks(spark, matcher, texts) == expected


def test_handles_dictionary_too_large_to_inline_in_query_plan(spark):
    aliases = {f"tool{i} kit": f"Tool {i}" for i in range(20_000)}
    texts = ["tool7 kit, tool19999 kit, tool8 kits", ""]
    assert collect_tech_stacks(spark, dictionary(spark, aliases), texts) == [
        ["Tool 19999", "Tool 7"],
        [],
    ]
    posts = table(spark, "id int, text_clean string", enumerate(texts))
    mentions = dictionary(spark, aliases).mentions(posts)
    assert collect_rows(mentions, "id", "alias") == [
        (0, "tool19999 kit"),
        (0, "tool7 kit"),
    ]


def test_alias_map_keeps_last_valid_entry(spark):
    entries = [
        (2, "go", "Y", None, False),
        (1, "Go", "X", "A", True),
        (3, "GO", None, "B", True),
    ]
    alias_map = build_alias_map(table(spark, "tech_aliases", entries))
    assert collect_rows(alias_map) == [("go", "Y", None, False, 2)]


def test_publish_preserves_entry_order_and_rejects_malformed_files(
    lake, folder, tmp_path
):
    def publish(content):
        (tmp_path / "aliases.json").write_text(content)
        publish_dictionary(
            read_dictionary_file(folder / "aliases.json"), lake.alias_map
        )

    def to_json(*pairs):
        return json.dumps(
            [{"name_stack": alias, "standard_name": name} for alias, name in pairs]
        )

    with pytest.raises(FileNotFoundError):
        lake.dictionary()
    publish(to_json(("old", "Old")))
    publish(to_json(("Go", "Z"), ("go", "A")))
    for malformed in ("", to_json(("new", "New"), ("cut", "Off"))[:-9]):
        with pytest.raises(ValueError, match="not one JSON array"):
            publish(malformed)
    assert collect_rows(lake.alias_map.read(), "alias", "standard_name") == [
        ("go", "A")
    ]


def test_stream_tagging_matches_batch_for_any_dictionary_size(
    spark, tmp_path, either_size
):
    rows = [
        ("1", "go and react native"),
        ("1", "go and react native"),
        ("2", "none"),
        (None, None),
    ]
    source, checkpoint, sink = (
        str(tmp_path / name) for name in ("in", "progress", "out")
    )
    posts = table(spark, "id string, text_clean string", rows)
    posts.write.parquet(source)
    tagged = dictionary(spark).tag(
        spark.readStream.schema(posts.schema).parquet(source)
    )
    writer = tagged.writeStream.trigger(availableNow=True)
    writer.start(sink, checkpointLocation=checkpoint).awaitTermination()
    assert collect_rows(spark.read.parquet(sink)) == collect_rows(
        dictionary(spark).tag(posts)
    )
