"""Integration tests for the corpus queries and pipeline on the supplied test datasets."""

import os
import subprocess
import sys
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hiringlake.llm import queries, queries_sql
from hiringlake.llm.documents import read_table
from hiringlake.llm.token_files import read_tokens, tokenizer_path
from hiringlake.session import scoped_settings, materialize_as_parquet
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, add_conflicting_columns


@pytest.fixture(scope="module")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def ask(tables):
    """Return a function that runs DuckDB SQL over the test tables and any given DataFrames."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "labels", "benchmark"):
        connection.read_parquet(f"{tables}/{name}.parquet").to_view(name)

    def run_sql(sql, **dataframes):
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.execute(sql).fetchall()

    return run_sql


@pytest.mark.parametrize(
    "name",
    ["nearest_vectors", "repeated_passages", "near_duplicates", "repeated_lines"],
)
def test_query_matches_reference_sql(spark, tables, ask, name):
    result_df = getattr(queries, name)(spark, tables)
    assert_same_rows(result_df.collect(), ask(getattr(queries_sql, name.upper())))


def test_held_out_quality_accuracy(spark, tables, ask):
    sql = "SELECT avg((predicted = quality)::INT) FROM found JOIN labels USING (doc_id)"
    scores_df = queries.quality_scores(spark, tables)
    assert ask(f"{sql} WHERE held_out", found=scores_df) > [(0.97,)]


def test_held_out_language_accuracy(spark, tables, ask):
    sql = "SELECT avg((lang_pred = lang)::INT) FROM found JOIN documents USING (doc_id)"
    assert ask(f"{sql} WHERE held_out", found=queries.languages(spark, tables)) > [
        (0.97,)
    ]


def test_flags_exactly_the_documents_containing_benchmark_items(spark, tables, ask):
    contaminated_df = (
        queries.benchmark_leaks(spark, tables).filter("contaminated").select("doc_id")
    )
    expected = ask(
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    assert expected and sorted(contaminated_df.collect()) == sorted(expected)


def test_source_mix_meets_targets_within_tolerance(spark, tables, ask):
    sql = """
        SELECT bool_and(is_near), round(sum(target) / sum(source_size), 9) FROM (
            SELECT source, source_size, target, abs(sum(taken) - any_value(target)) <= max(size) / 2
                   AND bool_and(taken <= 2 * size) AS is_near
            FROM mix GROUP BY source, source_size, target
        )"""
    assert ask(sql, mix=queries.source_mix(spark, tables)) == [(True, 1.5)]


def test_personal_data_lists_base_spans_first(spark, tables, ask):
    sql = """
        SELECT bool_and(base_sha256 = sha256(coalesce(array_to_string(
                   string_split(spans, ',')[:n_email + n_ip + n_card + n_phone], ','), ''))),
               bool_and((n_email > 0) = contains(text, '@')),
               bool_and(spans = '' OR regexp_matches(text, '[0-9]|AKIA'))
        FROM found JOIN documents USING (doc_id)"""
    assert ask(sql, found=queries.personal_data(spark, tables)) == [(True, True, True)]


def test_token_index(spark, tables, ask):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in ask("SELECT doc_id, text FROM documents ORDER BY doc_id"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_index(spark, tables).collect()) == expected


def test_every_stage_takes_effect_and_handles_edge_case_rows(spark, tables, ask):
    source_df = read_table(spark, tables, "documents")
    edge_case_rows = [(-n, text) for n, text in enumerate(EDGE_CASE_TEXTS, 1)] + [
        (None, "x"),
        *source_df.take(3),
    ]
    docs = add_conflicting_columns(source_df.union(documents(spark, edge_case_rows)))
    stage_outputs = {}
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = stage_outputs[name] = materialize_as_parquet(stage(spark, docs, tables))
    sql = """
        SELECT (SELECT avg(((doc_id IN (SELECT doc_id FROM quality)) = (l.quality = 1))::INT) > 0.99
                FROM labels l),
               (SELECT count(DISTINCT text) = count(DISTINCT doc_id)
                FROM near_dedup WHERE text > ''),
               (SELECT count(DISTINCT doc_id) FROM near_dedup d JOIN benchmark b
                ON contains(d.text, b.text)) = (SELECT count(DISTINCT doc_id) FROM near_dedup
                ANTI JOIN decontamination USING (doc_id)),
               (SELECT round(sum(n_chars) / (SELECT sum(n_chars) FROM decontamination), 1)
                FROM mixing),
               (SELECT list(doc_id ORDER BY start) FROM token_files)
                = (SELECT list(doc_id ORDER BY doc_id) FROM mixing)"""
    assert ask(sql, **stage_outputs) == [(True, True, True, 1.5, True)]


def test_every_stage_handles_empty_table(spark, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), tables).collect() == []


def test_pipeline_writes_token_files_to_configured_directory(spark, data_dir, tmp_path):
    with scoped_settings(spark, {corpus_pipeline.TOKEN_DIR_CONF_KEY: str(tmp_path)}):
        index = corpus_pipeline.run(spark, str(data_dir / "sf0.001"))
    assert index.count() == read_tokens(spark, str(tmp_path)).count() > 100


def test_runs_without_package_installed_on_executors(data_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
from hiringlake.llm import queries as q
from hiringlake.session import create_session
spark = create_session(master="local[4]", settings={{"spark.sql.shuffle.partitions": "2"}})
others = q.nearest_vectors, q.repeated_passages, q.languages, q.repeated_lines
for query in (corpus_pipeline.run, *others):
    assert query(spark, {str(data_dir / "sf0.001")!r}).collect()
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", script]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=600)
