import re

import pytest

from peneira.llm.license_templates import (
    COMMON_NAME_TEMPLATES,
    GRANT_TEMPLATES,
    TEMPLATES,
    LicenseTemplate,
)
from peneira.llm.licenses import find_licenses
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def test_finds_all_license_name_occurrences(spark):
    generator = TextGenerator(9)
    words = [
        "MIT",
        "MİT",
        "mit",
        "License",
        "licenseé",
        "Apache",
        "General",
        "PUBLIC",
        "x",
    ]
    texts = (
        "".join(
            w + generator.choice(" \n-_\xa0")
            for w in generator.choices(words, k=n % 25)
        )
        for n in range(500)
    )
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, "general public license"),
        (-1, "MIT License " * 5000),
    ]
    result_df = find_licenses(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    actual = [
        (
            doc_id,
            n_words,
            sorted(
                (m["start"], m["label"])
                for m in matches
                if m["template"] < len(COMMON_NAME_TEMPLATES)
            ),
            passthrough_value,
        )
        for doc_id, n_words, matches, passthrough_value in collect_rows(
            result_df.select("doc_id", "n_words", "matches", "words")
        )
    ]
    expected = [
        (
            doc_id,
            len(brute_force.split_normalised_words(text)),
            sorted(brute_force.find_common_license_names(text)),
            "words",
        )
        for doc_id, text in rows
    ]
    assert_same_rows(actual, expected)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_passage_matching_tolerates_edits_but_requires_key_phrases(spark):
    generator = TextGenerator(10)
    [mit_grant] = (
        template.text for template in GRANT_TEMPLATES if template.label == "mit"
    )
    rows = [
        (n, f"{generator.text(n % 3)} {template.text} {generator.text(n % 2)}")
        for n, template in enumerate(TEMPLATES)
    ]
    rows += [
        (
            -1,
            mit_grant.replace("any person", "whoever it may be").replace("\n", "\n * "),
        ),
        (-2, mit_grant.replace("free of charge", "for a fee")),
        (
            -3,
            "It is hereby granted, free of charge and without restriction, that you may pass.",
        ),
        (-4, None),
    ]
    results_by_id = {
        row.doc_id: row
        for row in find_licenses(create_documents_df(spark, rows)).collect()
    }
    for index in range(len(TEMPLATES)):
        assert [
            match.score
            for match in results_by_id[index].matches
            if match.template == index
        ] == [pytest.approx(1)]
    assert results_by_id[-1].labels == ["mit"] and 0.7 < results_by_id[-1].score < 1
    assert [
        (results_by_id[doc_id].labels, results_by_id[doc_id].score)
        for doc_id in (-2, -3, -4)
    ] == [([], 0.0)] * 3


def test_handles_custom_templates_and_empty_input(spark):
    templates = [
        LicenseTemplate("own", "Licença Própria"),
        LicenseTemplate("word", "WTFPL"),
    ]
    result_df = find_licenses(
        create_documents_df(spark, [(1, "wtfpl: licença própria")]), templates
    )
    assert collect_rows(result_df.select("labels")) == [(["own", "word"],)]
    assert find_licenses(create_documents_df(spark, []), templates).collect() == []
