"""Tests for toxicity scoring and filtering. All offensive text is synthetic test data."""

import pytest

from peneira.llm.lexicon import Lexicon
from peneira.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, score_toxicity
from tests.comparison import assert_same_rows, collect_rows
from tests.frames import create_df
from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("You IDIOT! idiots, idiot", [0.9, 0.5, 0.9]),
        ("1d10t іdіоt \uff49diot id\u200biot id!ot", [0.9] * 5),
        ("$cum 5cum scum$$$ @scum", [0.7] * 4),
        ("l0ser 1oser", [0.3] * 2),
        ("Shut\n  up", [0.4]),
        ("pond scum, and scum; idiot-proof", [0.7]),
        ("scumble closer 10537 5 cum", []),
        (None, []),
    ],
)
def test_lexicon_matches_obfuscated_terms_and_respects_exceptions(text, weights):
    terms = {"idiot": 0.9, "idiot*": 0.5, "scum": 0.7, "loser": 0.3, "shut up": 0.4}
    _, matches = Lexicon(terms, ["pond scum", "idiot proof"]).match(text)
    assert [weight for _, weight in matches] == weights


def test_empty_lexicon_matches_nothing():
    assert Lexicon({}).match("two words") == (2, [])


def test_scores_reflect_term_density_and_edge_case_rows_are_retained(spark):
    insult = "shut up, you stupid m0ron"
    non_toxic_rows = [
        (2, f"{insult} {TextGenerator(11).text(5000)}"),
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(1, insult), (1, insult), (None, insult), *non_toxic_rows]
        )
    )
    scores_by_id = {
        row[0]: row[1:]
        for row in collect_rows(
            score_toxicity(docs_df).select("doc_id", "score", "terms")
        )
    }
    assert (
        0
        < scores_by_id[9000][0]
        == scores_by_id[9001][0]
        < scores_by_id[2][0]
        < 0.3
        < scores_by_id[1][0]
        < 1
    )
    assert scores_by_id[1][1] == ["moron", "shut up", "stupid"]
    assert_same_rows(
        drop_toxic(docs_df),
        collect_rows(
            with_conflicting_columns(create_documents_df(spark, non_toxic_rows))
        ),
    )


def test_fit_learns_terms_and_stems_that_generalize_to_unseen_documents(spark):
    generator = TextGenerator(12)
    neutral_words = ["".join(generator.choices("abcdefg", k=5)) for _ in range(400)]

    def generate_text(is_toxic):
        toxic_words = [
            "zork",
            "zork",
            *("grump" + "".join(generator.choices("xyz", k=4)) for _ in range(2)),
        ]
        return " ".join(
            generator.choices(neutral_words, k=80)
            + generator.choices(toxic_words, k=3 * is_toxic)
        )

    rows = [(n, generate_text(n % 8 == 0)) for n in range(600)]
    labels = [
        *((n, int(n % 8 == 0)) for n in range(400)),
        (0, 1),
        (1, None),
        (None, 1),
        (9000, 1),
        (-5, 0),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows + make_edge_case_rows())
    )
    model = fit_toxicity(
        docs_df, create_df(spark, LABEL_SCHEMA, labels), max_examples=300
    )
    toxic_df = score_toxicity(docs_df, model).where("doc_id >= 400 AND score >= 0.3")
    assert_same_rows(toxic_df.select("doc_id"), [(n,) for n in range(400, 600, 8)])


def test_fit_returns_default_model_when_a_class_is_missing(spark):
    assert (
        fit_toxicity(
            create_documents_df(spark, [(1, "a")]),
            create_df(spark, LABEL_SCHEMA, [(1, 0)]),
        )
        == ToxicityModel()
    )
    assert (
        fit_toxicity(create_documents_df(spark, []), create_df(spark, LABEL_SCHEMA, []))
        == ToxicityModel()
    )
    assert score_toxicity(create_documents_df(spark, [])).collect() == []
