import pytest

from peneira.llm.repeated_lines import remove_repeated_lines
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("session", "max_broadcast_bytes", "keep_first"),
    [("spark", 1 << 30, False), ("without_broadcast", 0, True)],
)
def test_matches_brute_force_on_duplicate_lines_and_edge_cases(
    request, session, max_broadcast_bytes, keep_first
):
    generator = TextGenerator(2)
    common_lines = [
        "Home | About",
        " HOME | about\r",
        "Été",
        "été",
        "\xa0Home | About",
        "",
        " \t",
        "-",
    ]
    rows = [
        (
            n,
            "\n".join(
                [*generator.choices(common_lines, k=n % 4), generator.text(n % 5)]
            ),
        )
        for n in range(150)
    ]
    rows += [(200 + n, "in ten\nin nine" if n else "in ten") for n in range(10)]
    rows += [
        (300, "within one\n" * 50),
        *[(301, "one id")] * 12,
        (302, "-\nown"),
        (302, "own\n-"),
        (None, "-"),
    ]
    rows += [*make_edge_case_rows(), (303, "-\nx\n" * 50_000)]
    docs_df = with_conflicting_columns(
        create_documents_df(request.getfixturevalue(session), rows)
    ).repartition(3, "doc_id")
    result_df = remove_repeated_lines(
        docs_df, keep_first=keep_first, max_broadcast_bytes=max_broadcast_bytes
    )
    assert result_df.columns == docs_df.columns
    expected = [
        (*row, "key")
        for row in brute_force.deduplicate_lines(rows, keep_first=keep_first)
    ]
    assert_same_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped", "key"), expected
    )


def test_keep_first_preserves_first_occurrence(spark):
    result_df = remove_repeated_lines(
        create_documents_df(spark, [(2, "a\nb"), (1, "c\nA\na")]),
        min_documents=2,
        keep_first=True,
    )
    assert_same_rows(result_df, [(1, "c\nA", 3, 1), (2, "b", 2, 1)])


def test_handles_empty_input(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_rejects_min_documents_below_two(spark):
    with pytest.raises(ValueError, match="at least 2"):
        remove_repeated_lines(create_documents_df(spark, []), min_documents=1)
