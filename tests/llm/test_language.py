"""Test language identification on mixed-language texts and held-out documents."""

import zlib

import pytest

from heliolake.llm import language, queries
from heliolake.session import create_small_dataframe
from tests.llm.building import (
    SYLLABLES,
    corpus,
    collect_sorted,
    numbered,
    generate_text,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(300, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    rows += [
        (None, "aa"),
        ("", "bb"),
        ("123", "digits only"),
        (generate_text(50, 0, "cc"), None),
    ]
    return language.fit(create_small_dataframe(spark, rows, LABELLED_SCHEMA))


def detect_language_shares(
    spark, model, texts: list[str], **options
) -> list[dict[str, float]]:
    rows = collect_sorted(
        language.identify_languages(numbered(spark, texts), model, **options)
    )
    return [
        {entry["lang"]: entry["share"] for entry in row["languages"]} for row in rows
    ]


def test_fit_ignores_rows_without_labels_or_letters(model):
    assert model.languages == tuple(SYLLABLES)


def test_detects_languages_and_their_shares(spark, model):
    mixtures = [
        {"aa": 1},
        {"bb": 0.7, "aa": 0.3},
        {"cc": 0.5, "aa": 0.3, "bb": 0.2},
        {"aa": 0.95, "cc": 0.05},
    ]
    texts = [
        " ".join(
            generate_text(int(400 * share), "new", lang)
            for lang, share in mixture.items()
        )
        for mixture in mixtures
    ]
    for actual, expected in zip(
        detect_language_shares(spark, model, texts), mixtures, strict=True
    ):
        assert list(actual) == list(expected)
        assert actual == pytest.approx(expected, abs=0.02)


def test_penalty_prevents_single_word_from_adding_language(spark, model):
    text = generate_text(400, "new") + " schungkeit"
    assert list(detect_language_shares(spark, model, [text])[0]) == ["aa"]
    assert list(detect_language_shares(spark, model, [text], penalty=0.1)[0]) == [
        "aa",
        "bb",
    ]


def test_predictions_are_independent_of_partitioning(spark, model):
    docs = numbered(
        spark,
        [
            generate_text(count, count, lang)
            for count in range(1, 9)
            for lang in SYLLABLES
        ],
    )
    assert collect_sorted(
        language.identify_languages(docs.coalesce(1), model)
    ) == collect_sorted(language.identify_languages(docs, model))


def test_edge_case_rows(spark, model):
    text_with_language_switch = (
        generate_text(1000, 1, "aa") + " " + (generate_text(1000, 1, "bb") + " ") * 150
    )
    texts = [
        None,
        "",
        "12 + 3!",
        "Это совсем другое письмо",
        generate_text(20, 2, "cc").upper(),
        text_with_language_switch,
    ]
    docs = corpus(
        spark, [*enumerate(texts), (4, texts[4]), (None, texts[4])], "score lang_pred"
    )
    rows = collect_sorted(language.identify_languages(docs, model))
    assert [(row["lang_pred"], row["score"], row["languages"]) for row in rows[:3]] == [
        ("und", 0, [])
    ] * 3
    assert rows[3]["lang_pred"] in SYLLABLES and rows[3]["score"] < 0.1
    assert [row["lang_pred"] for row in rows[4:]] == ["cc", "cc", "bb", "cc"]
    filtered_df = language.filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert [row["doc_id"] for row in collect_sorted(filtered_df)] == [4, 4, 5, None]


def test_breaks_ties_alphabetically(spark):
    tied_model = language.fit(
        create_small_dataframe(
            spark, [("same words", "y"), ("same words", "x")], LABELLED_SCHEMA
        )
    )
    [row] = collect_sorted(
        language.identify_languages(numbered(spark, ["same words"]), tied_model)
    )
    assert (row["lang_pred"], row["score"]) == ("x", 0.5)


def test_empty_tables(spark, model):
    empty_model = language.fit(create_small_dataframe(spark, [], LABELLED_SCHEMA))
    assert (
        language.identify_languages(numbered(spark, ["words"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert language.identify_languages(numbered(spark, []), model).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        language.fit(
            create_small_dataframe(
                spark, [("a", lang) for lang in "xyz"], LABELLED_SCHEMA
            ),
            max_languages=2,
        )


def test_held_out_accuracy(spark, data_dir, documents):
    rows = list(
        zip(
            collect_sorted(queries.document_languages(spark, data_dir)),
            documents,
            strict=True,
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row, _ in rows
    )
    assert all(0 <= row["score"] <= 1 for row, _ in rows)
    is_correct = [
        row["lang_pred"] == document["lang"]
        for row, document in rows
        if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) > 0.99
