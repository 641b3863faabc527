import numpy as np
import pyarrow as pa
import pytest

from peneira.llm import decontamination
from peneira.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from peneira.llm.words import NORMALISED_WORD_PATTERN, WordSpans
from tests.comparison import assert_same_rows, collect_rows
from tests.frames import create_df
from tests.llm import brute_force
from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}{n}" for n in range(count))


@pytest.mark.parametrize("max_part_chars", [150, 1 << 20])
def test_matches_brute_force_on_benchmark_passages_and_edge_cases(
    spark, max_part_chars
):
    generator = TextGenerator(13)
    long_text = make_numbered_words("é", 30)
    items = [
        (10, long_text),
        (9, make_numbered_words("é", 14)),
        (2, "Short, item!"),
        (2, "Short, item!"),
        (None, "no id"),
    ]
    items += [(3, None), (4, "?!"), (5, make_numbered_words("q", 13))]
    passages = [
        long_text,
        long_text.upper(),
        make_numbered_words("é", 12),
        "SHORT\nitem",
        "short",
        "item no-id",
        make_numbered_words("Q", 13),
    ]
    rows = [
        (
            n,
            f"{generator.text(n % 3)} {passages[n % 7]} {generator.text(n % 50)}".strip(),
        )
        for n in range(200)
    ] + make_edge_case_rows()
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    benchmark_df = with_conflicting_columns(create_df(spark, ITEM_SCHEMA, items))
    result_df = find_contamination(docs_df, benchmark_df, max_part_chars=max_part_chars)
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            item_ids,
            bool(hit_positions) and 20 * len(hit_positions) >= n_words,
            "row",
        )
        for doc_id, n_words, hit_positions, item_ids in brute_force.contamination(
            rows, items
        )
    ]
    assert_same_rows(
        result_df.select(
            "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "row"
        ),
        expected,
    )


def test_removes_contaminated_documents_or_spans(spark):
    benchmark_df = create_df(spark, ITEM_SCHEMA, [(1, "the answer")])
    rows = [
        (1, f"The answer: {make_numbered_words('w', 38)}"),
        (2, f"The answer: {make_numbered_words('w', 39)}"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        collect_rows(docs_df.where("doc_id > 1")),
    )
    cleaned_df = remove_contaminated_spans(
        create_documents_df(
            spark, [(1, "So, THE answer Is\nhere."), (2, "No."), (3, None)]
        ),
        benchmark_df,
    )
    assert_same_rows(cleaned_df.select("text"), [("So, Is\nhere.",), ("No.",), (None,)])


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda hashes, width: np.zeros_like(hashes[width - 1 :]),
    )
    index = decontamination._build_benchmark_index([("1", "a b"), ("2", "c d")], 13)
    hits = decontamination._find_verified_hits(
        WordSpans(pa.array(["x c d a", "b"]), NORMALISED_WORD_PATTERN), index
    )
    assert list(hits) == [(0, 1, 3, {"2"})]


def test_handles_empty_inputs(spark):
    result_df = find_contamination(
        create_documents_df(spark, [(1, "a b")]), create_df(spark, ITEM_SCHEMA, [])
    )
    assert collect_rows(result_df.select("n_words", "n_hit", "contaminated")) == [
        (2, 0, False)
    ]
    assert (
        find_contamination(
            create_documents_df(spark, []), create_df(spark, ITEM_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
