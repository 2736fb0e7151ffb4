"""Test the predefined queries and the pipeline on the sample corpus and edge-case corpora."""

import hashlib
import random
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import test_substrings
from tests.llm.corpora import row_multiset, edge_case_rows, random_text
from tests.support import arrow_table, assert_same_table
from tidegauge.llm import queries
from tidegauge.llm.documents import read_documents
from tidegauge.llm.sql import EXACT_COPY_GROUPS_SQL
from tidegauge.llm.vocabulary import load_vocabulary, read_model

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key int, row int"


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def write_documents(folder, rows) -> str:
    pq.write_table(arrow_table(SCHEMA, rows), folder / "documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return read_documents(spark, data_dir).collect()


def test_exact_copy_groups_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_COPY_GROUPS_SQL).to_arrow_table()
    assert_same_table(queries.exact_copy_groups(spark, data_dir), expected)


def test_substring_digests_shuffle_texts_once(
    spark, data_dir, sample, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = queries.repeated_substring_digests(spark, data_dir)
    assert set(map(tuple, result.collect())) == {
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped))
        for doc_id, size, spans, deduped in test_substrings.expected_substring_dedup(
            [row[:2] for row in sample], 400
        )
    }
    result.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_piece_digests(spark, data_dir, sample):
    processor = load_vocabulary(read_model()).processor
    encoded = {row.doc_id: processor.encode(row.text, add_eos=True) for row in sample}
    assert set(row_multiset(queries.piece_digests(spark, data_dir), "*")) == {
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(processor.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    }


def test_language_predictions_are_accurate_on_held_out_set(spark, data_dir, sample):
    predictions = {
        row.doc_id: row
        for row in queries.language_predictions(spark, data_dir).collect()
    }
    held_out = [row for row in sample if zlib.crc32(b"%d" % row.doc_id) % 4 == 2]
    assert {row.doc_id for row in held_out} == {
        n for n, row in predictions.items() if row.held_out
    }
    assert sum(
        predictions[row.doc_id].lang_pred == row.lang for row in held_out
    ) >= 0.95 * len(held_out)


def test_empty_table_returns_empty_results(spark, tmp_path):
    data_dir = write_documents(tmp_path, [])
    query_fns = [
        f
        for f in vars(queries).values()
        if getattr(f, "__module__", "") == queries.__name__
    ]
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda f: f(spark, data_dir).collect(), [corpus_pipeline.run, *query_fns]
        )
    assert list(results) == [[]] * 11


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    first = random_text(rng, 300)
    second = random_text(rng, 80)
    footer = random_text(rng, 9)
    rows = [
        (1, f"{first}\n{footer}"),
        (2, f"{second}\n{footer}"),
        (3, "buy now " * 100),
        (4, second),
        (5, f"{first} again"),
        *edge_case_rows(),
    ]
    data_dir = write_documents(
        tmp_path, [(n, t, None, "a" if n == 2 else None) for n, t in rows]
    )
    docs, id_counts = read_documents(spark, data_dir), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == read_documents(spark, data_dir).schema
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    assert id_counts["quality_rules"] == Counter(
        [1, 2, 4, 5, 9005, 9005, 9006, 9006, 9007, None]
    )
    assert id_counts["quality_rules"] - id_counts["line_dedup"] == {4: 1}
    assert id_counts["line_dedup"] - id_counts["near_dedup"] == {5: 1, 9005: 1}
    assert (
        id_counts["source_mix"][2] == 3
        and id_counts["piece_encoding"] == id_counts["source_mix"]
    )
    assert docs.filter("doc_id = 2").first().decoded_sha256 == sha256(second)
