"""Test token files against direct tokenizer output."""

import random
import shutil
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hiringlake.llm import varbyte
from hiringlake.llm.encoding import (
    CachedWordEncoder,
    encode_texts,
    encodes_word_by_word,
)
from hiringlake.llm.token_files import read_tokens, tokenizer_path, write_tokens
from hiringlake.session import scoped_settings
from tests.llm.corpora import (
    documents,
    generate_words,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)

BY_WORD = tokenizer_path("word_bpe_49k.json")
BY_BYTE = tokenizer_path("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(BY_WORD)
SMALL_CACHE_ENCODER = CachedWordEncoder(TOKENIZER, capacity=25)


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
    )
)
def test_varbyte_round_trip(values):
    encoded = varbyte.encode(np.array(values, np.uint32))
    assert varbyte.decode(*encoded, len(values)).tolist() == values


def test_varbyte_byte_layout():
    control, data = varbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert (control.tolist(), data.tolist()) == ([0b11_10_01_00], list(range(1, 11)))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(max_size=4) | st.sampled_from([*" \n\x1c,.!'sΣ́", "<|endoftext|>"])
    )
)
def test_cached_word_encoding_matches_full_text_encoding_even_after_eviction(fragments):
    for separator in ("", " ", "", "\r"):
        texts = pa.array(
            [separator.join(fragments), "", separator.join(fragments[::-1])]
        )
        for actual, expected in zip(
            SMALL_CACHE_ENCODER(texts), encode_texts(TOKENIZER, texts)
        ):
            assert actual.tolist() == expected.tolist()


def test_word_by_word_encoding_is_disabled_for_whitespace_preserving_tokenizer():
    assert encodes_word_by_word(TOKENIZER)
    assert not encodes_word_by_word(Tokenizer.from_file(BY_BYTE))


@pytest.mark.parametrize("vocabulary, end_id", [(BY_WORD, 1), (BY_BYTE, 70_000)])
def test_round_trip_in_id_order(spark, tmp_path, vocabulary, end_id):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(vocabulary)
    rows = build_rows_with_edge_cases(
        [" ".join(generate_words(rng, count)) for count in (*range(9, 90), 30_000)]
    )
    path = str(tmp_path / "with space")
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        write_tokens(
            add_conflicting_columns(documents(spark, rows)),
            path,
            vocabulary,
            end_id,
            1000,
        )

    expected, stream = [], []
    for doc_id, text in sorted(rows[:-1]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert sorted(read_tokens(spark, path).collect()) == expected
    token_counts_df = (
        spark.read.parquet(f"{path}/vocabulary")
        .orderBy("rank")
        .select("token_id", "count")
    )
    assert token_counts_df.collect() == sorted(
        Counter(stream).items(), key=lambda item: (-item[1], item[0])
    )
    shards = list((tmp_path / "with space" / "shards").iterdir())
    assert len(shards) > 10 and sum(
        shard.stat().st_size for shard in shards
    ) < 1.5 * len(stream)


def test_read_ignores_orphaned_shard_and_raises_on_corrupt_shard(spark, tmp_path):
    write_tokens(documents(spark, [(1, "a few words")]), str(tmp_path), BY_WORD, 1)
    (shard,) = (tmp_path / "shards").iterdir()
    shutil.copy(shard, shard.with_stem("left-behind"))
    assert len(read_tokens(spark, str(tmp_path)).collect()) == 1
    shard.write_bytes(shard.read_bytes()[:-1] + b"\xff")
    with pytest.raises(Exception, match="damaged"):
        read_tokens(spark, str(tmp_path)).collect()


def test_write_accepts_empty_table_and_rejects_existing_output(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), BY_WORD, 1)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="already"):
        write_tokens(documents(spark, []), str(tmp_path), BY_WORD, 1)
