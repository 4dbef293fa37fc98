"""End-to-end tests for the queries and the pipeline on the provided, edge-case and empty corpora."""

import hashlib
import zlib
from functools import partial

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hitsieve.llm import queries, queries_sql
from hitsieve.sources.scratch import materialize
from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import (
    assert_same_rows,
    copy_tables,
    in_background,
    losing_executors,
    read_rows,
    run_sql,
)

OUTPUT_SCHEMAS = {
    queries.personal_data_spans: "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
    "base_sha256 string, spans string",
    queries.nearest_embeddings: "query_id long, rank integer, vec_id long, score double",
    queries.near_duplicate_components: "doc_id long, n_shingles long, component_id long",
    queries.language_model_scores: "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double",
    queries.document_shards: "doc_id long, size long, text_crc32 long, law string, shard integer, slot long, "
    "grown_shard integer",
    queries.page_texts: "page_id long, url string, text string, n_chars long",
    queries.mixing_rates: "doc_id long, n_tokens long, domain string, membership double, rate double, copies integer",
    queries.toxicity_scores: "doc_id long, held_out boolean, score double, predicted integer, n_hits integer",
    queries.packed_pieces: "doc_id long, piece integer, start long, length long, ids_crc32 long, sequence_id long, "
    "offset long",
    queries.quality_verdicts: "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, failure_bits long, policy string",
}
OUTPUT_SCHEMAS[corpus_pipeline.run] = OUTPUT_SCHEMAS[queries.packed_pieces]
PER_DOCUMENT_QUERIES = [
    query
    for query, schema in OUTPUT_SCHEMAS.items()
    if schema.startswith("doc_id") and "piece" not in schema
]


@pytest.fixture(scope="module", params=["given", "awkward", "empty"])
def folder(request, tiny_dir, data_dir, tmp_path_factory):
    if request.param == "given":
        return data_dir
    tables = {
        name: read_rows(tiny_dir, name)
        for name in ("documents", "labels", "pages", "embeddings")
    }
    tables["documents"] += [
        {"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_ROWS
    ]
    tables = {
        name: [*rows, *rows[:9], {}] if request.param == "awkward" else []
        for name, rows in tables.items()
    }
    return copy_tables(tiny_dir, tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def results(spark, folder):
    def run_query(query):
        df = query(spark, folder)
        return (
            ", ".join(
                f"{field.name} {field.dataType.typeName()}" for field in df.schema
            ),
            df.toArrow(),
        )

    with in_background(
        {query: partial(run_query, query) for query in reversed(OUTPUT_SCHEMAS)}
    ) as futures:
        return {query: future.result() for query, future in futures.items()}


def test_output_schemas_and_row_counts(folder, results):
    assert {query: schema for query, (schema, _) in results.items()} == OUTPUT_SCHEMAS
    assert {len(results[query][1]) for query in PER_DOCUMENT_QUERIES} == {
        len(read_rows(folder, "documents"))
    }
    assert len(results[queries.page_texts][1]) == len(read_rows(folder, "pages"))


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_components, queries.quality_verdicts]
)
def test_query_matches_reference_sql(folder, results, query):
    assert_same_rows(
        results[query][1], run_sql(getattr(queries_sql, query.__name__.upper()), folder)
    )


@pytest.mark.parametrize(
    "query",
    [queries.language_model_scores, queries.document_shards, queries.packed_pieces],
)
def test_executor_loss_does_not_change_results(spark, tiny_dir, query):
    expected = query(spark, tiny_dir).toArrow()
    with losing_executors(spark):
        assert_same_rows(query(spark, tiny_dir), expected)
