import numpy as np
import pyarrow as pa
import pytest

from peneira.llm.arrays import hash_range_index
from peneira.llm.frames import select_versioned_texts
from peneira.llm.repeated_passages import (
    _find_anchors,
    _find_candidate_windows,
    remove_repeated_passages,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def assert_matches_brute_force(result_df, rows, width):
    actual = collect_rows(result_df.select("doc_id", "n_words", "n_removed", "text"))
    expected = [
        (doc_id, n_words, n_words - len(kept_words), kept_words)
        for doc_id, n_words, kept_words in brute_force.deduplicate_passages(rows, width)
    ]
    assert_same_rows(
        [(*row[:3], brute_force.split_on_whitespace(row[3])) for row in actual],
        expected,
    )


@pytest.mark.parametrize(
    ("session", "max_broadcast_bytes"), [("spark", 1 << 30), ("without_broadcast", 0)]
)
def test_matches_brute_force_on_duplicate_passages_and_edge_cases(
    request, session, max_broadcast_bytes
):
    generator = TextGenerator(1)
    long_text = generator.text(120)
    threshold_text = generator.text(50)
    short_text = generator.text(49)
    passages = [
        long_text,
        threshold_text,
        short_text,
        long_text.replace(" ", "\n\t"),
        long_text.upper(),
        f"{threshold_text} {threshold_text}",
    ] * 20
    rows = [
        (-n, f"{generator.text(n % 30)} {passage} {generator.text(n % 7)}")
        for n, passage in enumerate(passages)
    ]
    rows += [
        *make_edge_case_rows(),
        (None, long_text),
        (5, f"a {long_text}"),
        (5, f"b c {threshold_text}"),
        (6, "la " * 300),
        (7, "la " * 60),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(request.getfixturevalue(session), rows)
    ).repartition(3, "doc_id")
    result_df = remove_repeated_passages(
        docs_df, max_broadcast_bytes=max_broadcast_bytes
    )
    assert result_df.columns == [*docs_df.columns, "removed_spans"]
    assert_matches_brute_force(result_df, rows, 50)


@pytest.mark.parametrize("width", [1, 7])
def test_matches_brute_force_on_small_vocabulary(spark, width):
    generator = TextGenerator(width)
    rows = [
        (n, " ".join(generator.choices("abc", k=generator.randrange(25))))
        for n in range(300)
    ]
    assert_matches_brute_force(
        remove_repeated_passages(create_documents_df(spark, rows), width), rows, width
    )


def test_preserves_whitespace_in_remaining_text(spark):
    result_df = remove_repeated_passages(
        create_documents_df(
            spark, [(1, "a b c"), (2, " x\ta  b\nc y\n\nz a b c"), (3, None)]
        ),
        3,
    )
    spans = [{"start": 1, "end": 4}, {"start": 6, "end": 9}]
    expected = [
        (1, "a b c", 3, 0, []),
        (2, " x\ty\n\nz ", 9, 6, spans),
        (3, None, 0, 0, []),
    ]
    assert sorted(collect_rows(result_df)) == expected


def test_deduplicates_windows_within_block_before_shuffle(spark):
    block = (
        select_versioned_texts(
            create_documents_df(spark, [(n, "a b c") for n in range(90)])
        )
        .toArrow()
        .combine_chunks()
    )
    [windows] = _find_candidate_windows(
        block.to_batches(), lambda _, anchors: anchors == anchors, width=3
    )
    assert (len(windows), windows["low"].null_count, len(windows["high"].unique())) == (
        90,
        89,
        90,
    )


def test_anchors_are_sparse_and_evenly_distributed_across_sketch_shards():
    _, anchors = _find_anchors(pa.array([TextGenerator(0).text(100_000)]), width=50)
    assert np.bincount(hash_range_index(anchors, 4)) == pytest.approx(
        [100_000 / 13.5 / 4] * 4, rel=0.1
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
