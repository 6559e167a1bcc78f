"""Cutting and hashing words inside a task."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hiringlake.llm.arrays import pack_by_bucket, iter_chunks, pack, unpack
from hiringlake.llm.words import TokenizedTexts, tokenize_normalized, rolling_hashes
from tests.llm.corpora import split_words


@settings(deadline=None)
@given(st.lists(st.text("ab\0é \n\xa0", max_size=60), min_size=2))
def test_words_and_their_hashes_agree_with_a_plain_split(texts):
    words = TokenizedTexts(pa.array(texts).slice(1))
    expected = [word for text in texts[1:] for word in split_words(text)]
    assert words.strings(np.arange(len(expected))).to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts[1:]]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_every_byte_of_a_long_word_counts():
    variants = [
        "a" * at + "b" + "a" * (n - at - 1) for n in range(1, 50) for at in range(n)
    ]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes())) == len(variants)


def test_a_run_hashes_alike_wherever_it_starts():
    hashes = TokenizedTexts(pa.array(["a b c x a b c b a c"])).hashes()
    runs = rolling_hashes(hashes, np.arange(8), 3)
    assert runs[0] == runs[4] and len(set(runs)) == 7


def test_plain_words_end_at_punctuation_of_any_script():
    text = pa.array(["Über—«ALLES», x2\xa0日本語"])
    assert (
        tokenize_normalized(text, digits=True).strings(np.arange(4)).to_pylist()[2]
        == "x2"
    )
    found = tokenize_normalized(text, digits=False).strings(np.arange(4)).to_pylist()
    assert found == ["über", "alles", "x", "日本語"]


def test_chunks_keep_every_row_whole():
    texts = ["", "a" * 25, "b", "c" * 9, "", "d"]
    batch = pa.record_batch({"text": texts})
    parts = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([batch.slice(0, 0), batch], 10)
    ]
    assert sum(parts, []) == texts and len(parts) == 3


def test_packed_arrays_come_back():
    values, bounds = unpack(pack(np.arange(6), [0, 1, 1, 6]).slice(1), np.int64)
    assert (values.tolist(), bounds.tolist()) == ([1, 2, 3, 4, 5], [0, 0, 5])
    rows = pack_by_bucket(np.array([700, 3, 700]), values=np.array([1, 2, 3]))
    assert rows["bucket"].to_pylist() == [3, 700]
    assert unpack(rows["values"], np.int64)[0].tolist() == [2, 1, 3]
