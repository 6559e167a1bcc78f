import html
import random
from html.entities import html5
from html.parser import HTMLParser

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from hiringlake.functions.markup import decode_entities, html_to_text
from hiringlake.functions.text import WHITE_SPACE, has_more_words_than, word_count
from tests.samples import evaluate

CASES = {
    None: "",
    "Acme | SWE<p>We&#x27;re hiring &amp; growing": "Acme | SWE\nWe're hiring & growing",
    'Acme | <a href="https://a.example">a.example</a> | SWE': "Acme |\na.example\n| SWE",
    "use &lt;b&gt;bold&lt;/b&gt; text": "use\nbold\ntext",
    "R&amp;amp;D, R&amp;amp;amp;D": "R&D, R&amp;D",
    "&amp;lt;b&amp;gt; stays text": "<b> stays text",
    "team of &lt; 10 <3": "team of < 10 <3",
    "<p>  one  two </p><p> </p><p>&nbsp;three</p>": "one  two\nthree",
    'a<script>var t="</p>";</script><!-- <b> --><STYLE>p{}</style >b': "a\nb",
    "<a title=\"a > b\" href='c>d'>x</a><p don't>y": "x\ny",
    "<!DOCTYPE html><?xml a?>a\u2028b\x1cc\x1fd&#10;e": "a\nb\nc\x1fd\ne",
    "<scripted>kept</scripted>": "kept",
    "a <b ratio": "a <b ratio",
}


class TextNodeParser(HTMLParser):
    """Independent HTML-to-text reference implementation using the standard library parser."""

    def __init__(self, body: str):
        super().__init__()
        self.text = ""
        self.feed(html.unescape(body))
        self.close()

    def handle_data(self, data):
        if not self.cdata_elem:
            self.text += data

    def end_line(self, *_):
        self.text += "\n"

    handle_starttag = handle_endtag = handle_comment = handle_decl = handle_pi = (
        end_line
    )

    def cleaned(self) -> str:
        return "\n".join(filter(None, map(str.strip, self.text.splitlines())))


def test_html_to_text_matches_expected_output(spark):
    assert evaluate(spark, html_to_text, CASES) == list(CASES.values())


def test_html_to_text_matches_stdlib_parser_on_sample_data(spark, data_dir):
    hits = pq.read_table(data_dir / "sf0.1" / "comment_hits.parquet")
    bodies = [
        body
        for name in ("text", "comment_text")
        for body in hits[name].to_pylist()
        if body
    ]
    assert evaluate(spark, html_to_text, bodies) == [
        TextNodeParser(body).cleaned() for body in bodies
    ]


def test_html_to_text_matches_stdlib_parser_on_random_markup(spark):
    fragments = [
        *"<p> </p> <br/> <I> <!--x--> <!x> <?x?> <script>1<2</script> &lt;u&gt; <a/b=c>".split(),
        *"&amp; &amp;amp; &copy &#150; &nbsp; &no; & ; # > é 🚀 ' \" =".split(),
        *['<a b = "1>2">', "< ", "<1", " a", " ", "\t", "\r\n", "\x85", "\x1f"],
    ]
    rng = random.Random(0)
    bodies = ["".join(rng.choices(fragments, k=10)) for _ in range(3000)]
    assert evaluate(spark, html_to_text, bodies) == [
        TextNodeParser(body).cleaned() for body in bodies
    ]


def test_decodes_all_named_entities_and_numeric_edge_cases(spark):
    codes = [
        *range(300),
        0xD7FF,
        0xD800,
        0xFDD0,
        0xFEFF,
        0xFFFE,
        0x1F680,
        0x10FFFF,
        0x110000,
    ]
    texts = [f"a&{name}{suffix}" for name in html5 for suffix in ("", "x;", " ")]
    texts += [
        f"&#{code}; &#x{code:x} &#X000000000{code:X};" for code in [*codes, 10**30]
    ]
    assert evaluate(spark, decode_entities, texts) == list(map(html.unescape, texts))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("&#;xX019 ampltcoynié", max_size=12), min_size=100, max_size=200)
)
def test_decode_entities_matches_stdlib_on_entity_fragments(spark, texts):
    assert evaluate(spark, decode_entities, texts) == list(map(html.unescape, texts))


def test_html_to_text_handles_pathological_input_without_truncation(spark):
    # These inputs are designed to cause a stack overflow or quadratic runtime in a naive regex.
    size = 100_000
    bodies = ["<a " * size, "<a" + " b='c'" * size + ">end", "&" * size, "x<p>" * size]
    bodies += ["<a b='>' " * size, "<script " * size]
    cleaned = evaluate(spark, html_to_text, bodies)
    assert cleaned[:4] == [bodies[0].strip(), "end", bodies[2], "\n".join("x" * size)]
    assert cleaned[4:] == [body.strip() for body in bodies[4:]]


def test_word_count_matches_python_whitespace_split(spark):
    texts = [
        "",
        " ",
        "a | b",
        *(f"{sep}a{sep}{sep}b{sep}" for sep in WHITE_SPACE + "\u200b\u180e"),
    ]
    counts = [len(text.split()) for text in texts]
    assert evaluate(spark, word_count, texts) == counts
    exceeds_threshold = evaluate(
        spark, lambda text: has_more_words_than(text, 2), texts
    )
    assert exceeds_threshold == [count > 2 for count in counts]
