"""Test that texts in unknown languages are dropped regardless of label. All test data is synthetic."""

import random
import string

import pytest

import corpus_pipeline
from heliolake.llm import language, language_filter
from heliolake.session import create_small_dataframe
from tests.llm.building import SYLLABLES, generate_text, words

LABELLED_SCHEMA = "text string, lang string"
CYRILLIC = "абвгдежзиклмнопрстуфхцчшыэюя"
IDEOGRAPHS = "".join(map(chr, range(0x4E00, 0x5A00)))
CLEAN_ROWS = [
    (generate_text(200, seed, lang), lang) for lang in SYLLABLES for seed in range(30)
]


def generate_gibberish(
    word_count: int, seed: object, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(word_count)
    )


def get_dropped_rows(spark, rows: list[tuple]) -> set[tuple]:
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_small_dataframe(spark, rows, LABELLED_SCHEMA), ""
    )
    return set(rows) - set(map(tuple, filtered_df.collect()))


def test_drops_gibberish_and_unknown_scripts_despite_label(spark):
    alphabets = (string.ascii_lowercase, CYRILLIC, "".join(SYLLABLES["aa"]))
    gibberish_rows = [
        (generate_gibberish(count, count, alphabet), "aa")
        for alphabet in alphabets
        for count in (8, 40, 400)
    ]
    assert get_dropped_rows(spark, CLEAN_ROWS + gibberish_rows) == set(gibberish_rows)


def test_drops_duplicated_gibberish(spark):
    gibberish_row = (generate_gibberish(12, "copied"), "aa")
    assert get_dropped_rows(spark, CLEAN_ROWS + [gibberish_row] * 150) == {
        gibberish_row
    }


def test_drops_gibberish_when_ngram_cardinality_is_high(strained):
    ideograph_rows = [
        (generate_gibberish(1000, seed, IDEOGRAPHS), "dd") for seed in range(80)
    ]
    assert (
        language.fit(
            create_small_dataframe(strained, ideograph_rows, LABELLED_SCHEMA)
        ).seen.mean()
        > 0.95
    )
    alphabets = (string.ascii_lowercase, CYRILLIC)
    gibberish_rows = [
        (generate_gibberish(30, lang, alphabet), lang)
        for alphabet in alphabets
        for lang in ("aa", "dd", None)
    ]
    assert get_dropped_rows(
        strained, CLEAN_ROWS + ideograph_rows + gibberish_rows
    ) == set(gibberish_rows)


def test_keeps_short_mixed_and_repetitive_texts(strained):
    texts = [
        generate_text(count, f"short {seed}")
        for count in (1, 2, 3, 5)
        for seed in range(10)
    ]
    texts += [
        " ".join(generate_text(40, "mixed", lang) for lang in SYLLABLES),
        " ".join(
            map(
                " ".join,
                zip(*(words(40, "woven", lang) for lang in SYLLABLES), strict=True),
            )
        ),
        f"{generate_text(60, 'half')} {generate_gibberish(60, 'half', CYRILLIC)}",
        f"{generate_text(8, 'name')} {generate_gibberish(2, 'name')}",
        f"{generate_text(5, 'key')} {generate_gibberish(7, 'key')}",
        " ".join(words(1, "again") * 300),
    ]
    rows = [(text, lang) for text in texts for lang in ("aa", "bb", None)]
    assert get_dropped_rows(strained, CLEAN_ROWS + rows) == set()


def test_keeps_low_resource_languages_and_still_drops_gibberish(spark):
    low_resource_rows = [
        ("Ένα μόνο κείμενο", "ee"),
        ("yksi lyhyt teksti", "ff"),
        ("toinen pieni kirjoitus", "ff"),
    ]
    gibberish_rows = [(generate_gibberish(30, lang), lang) for lang in ("aa", None)]
    assert get_dropped_rows(
        spark, CLEAN_ROWS + low_resource_rows + gibberish_rows
    ) == set(gibberish_rows)


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        language_filter.fit(
            create_small_dataframe(spark, CLEAN_ROWS, LABELLED_SCHEMA), max_languages=2
        )
