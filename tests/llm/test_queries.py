"""Run the built-in corpus queries on the sample tables, checking schemas and comparing rows with reference results."""

import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from peneira.llm import queries, statements
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.brute_force import sha256


@pytest.fixture
def run(spark, sample_dir):
    def run_and_check_schema(query, schema):
        result_df = query(spark, sample_dir)
        assert (
            result_df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
        )
        return collect_rows(result_df)

    return run_and_check_schema


def table(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return table(sample_dir, "documents", "doc_id", "text")


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).fetchall()


def test_packed_pieces(run, texts):
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    actual = run(queries.packed_pieces, schema)
    expected = [
        (*chunk[:3], zlib.crc32(chunk[4]), chunk[3])
        for chunk in brute_force.tokenize_into_chunks(texts)
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    lengths = brute_force.compute_sequence_lengths(
        [(*row[5:], row[2]) for row in actual]
    )
    assert sum(lengths) > 0.99 * 1024 * len(lengths)


def test_repeated_passages(run, texts, sample_dir):
    actual = run(
        queries.repeated_passages,
        "doc_id long, n_words long, n_removed long, kept_sha256 string",
    )
    deduplicated = brute_force.deduplicate_passages(texts)
    assert_same_rows(
        actual,
        [
            (doc_id, n_words, n_words - len(words), sha256(" ".join(words)))
            for doc_id, n_words, words in deduplicated
        ],
    )
    assert_same_rows(actual, run_sql(statements.REPEATED_PASSAGES_SQL, sample_dir))


def test_repeated_lines(run, texts, sample_dir):
    actual = run(
        queries.repeated_lines,
        "doc_id long, n_lines long, n_dropped long, kept_sha256 string",
    )
    assert_same_rows(
        actual,
        [
            (doc_id, *counts, sha256(text))
            for doc_id, text, *counts in brute_force.deduplicate_lines(texts)
        ],
    )
    assert_same_rows(actual, run_sql(statements.REPEATED_LINES_SQL, sample_dir))


def test_licenses(run, texts):
    schema = """doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string,
        labels string, score double"""
    actual = run(queries.licenses, schema)
    expected = []
    for doc_id, text in texts:
        matches = brute_force.find_common_license_names(text)
        start_bounds = (
            agg_func((start for start, _ in matches), default=None)
            for agg_func in (min, max)
        )
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(brute_force.split_normalised_words(text)),
                len(matches),
                *start_bounds,
                labels,
            )
        )
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(
        {*base_labels.split(",")} <= {"", *labels.split(",")} and 0 <= score <= 1
        for *_, base_labels, labels, score in actual
    )
    assert {"gpl,gpl-3.0", "apache,apache-2.0", "cc-by-nc"} <= {
        row[6] for row in actual
    }


def test_nearest_vectors(run, sample_dir):
    actual = run(
        queries.nearest_vectors, "query_id long, rank int, vec_id long, score long"
    )
    assert_same_rows(actual, run_sql(statements.NEAREST_VECTORS_SQL, sample_dir))


def test_toxicity_on_held_out_labels(run, texts, sample_dir):
    actual = run(
        queries.toxicity, "doc_id long, held_out boolean, score double, predicted int"
    )
    assert_same_rows(
        [row[:2] for row in actual],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id, _ in texts],
    )
    labels = dict(table(sample_dir, "labels", "doc_id", "toxic"))
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in actual
        if held_out and doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((0, 1)) + outcomes.count((1, 0))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.85


def test_contamination(run, texts, sample_dir):
    schema = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    items = table(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(hit_positions) and 20 * len(hit_positions) >= n_words,
        )
        for doc_id, n_words, hit_positions, item_ids in brute_force.contamination(
            texts, items
        )
    ]
    assert_same_rows(run(queries.contamination, schema), expected)


def test_secrets(run, texts):
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    actual = run(queries.secrets, schema)
    expected = []
    for doc_id, text in texts:
        spans = brute_force.find_secrets_by_pattern(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc_id, *counts, sha256(formatted_spans), formatted_spans))
    assert_same_rows(actual, expected)
