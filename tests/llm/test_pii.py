"""Test that pseudonymisation preserves format, validity and referential integrity. All PII here is synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from heliolake.llm import pii, queries
from heliolake.llm.feistel import FeistelCipher
from heliolake.session import create_small_dataframe
from tests.comparing import get_physical_plan
from tests.llm.building import corpus, collect_sorted, numbered, generate_text

PSEUDONYM_KEY = "made-up key"
PII_SAMPLES = {
    "Jo.Doé+1@mail.example.com": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "4111111111111112": "account",
    "078-05-1120": "ssn",
    "2024-02-29": "date",
    "31.12.1999": "date",
    "12/31/1999": "date",
    "31/12/1999": "date",
    "+1 (202) 555-0143": "phone",
    "+49 30 901820": "phone",
    "192.0.2.17": "ipv4",
}
NON_PII_SAMPLES = [
    "2023-02-29",
    "1850-01-01",
    "13/13/2000",
    "666-05-1120",
    "256.1.1.1",
    "1.2.3.4.5",
    "version 4.0.",
    "3.1415926535897932",
    "1711929600000",
    "4111111111111",
    "id4111111111111111",
    "DE00 3704 0044 0532 0130 0",
    "...@example.com",
]


def pseudonymise_texts(
    spark, texts: list[str | None], key: str = PSEUDONYM_KEY, **options
) -> list[dict]:
    return collect_sorted(pii.pseudonymise(numbered(spark, texts), key, **options))


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c
        for c in text
    )


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(number: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits(number)))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


def test_pseudonyms_preserve_format_and_kind_and_depend_on_key(spark):
    texts = [f"Ünï 😀 ({value}), and {value}." for value in PII_SAMPLES]
    rows = pseudonymise_texts(spark, texts)
    other_key_rows = pseudonymise_texts(spark, texts, "another made-up key")
    second_pass_rows = pseudonymise_texts(spark, [row["text"] for row in rows])
    for (value, kind), row, other_key_row, second_pass_row in zip(
        PII_SAMPLES.items(), rows, other_key_rows, second_pass_rows, strict=True
    ):
        first, second = row["pseudonyms"]
        assert (
            first == second
            and first["kind"] == second_pass_row["pseudonyms"][0]["kind"] == kind
        )
        assert row["text"] == f"Ünï 😀 ({first['value']}), and {first['value']}."
        assert shape(first["value"]) == shape(value)
        assert (
            len({value, first["value"], other_key_row["pseudonyms"][0]["value"]}) == 3
        )


def test_invalid_values_are_unchanged(spark):
    rows = pseudonymise_texts(spark, NON_PII_SAMPLES)
    assert [(row["text"], row["pseudonyms"]) for row in rows] == [
        (text, []) for text in NON_PII_SAMPLES
    ]


def test_pseudonyms_are_consistent_across_formats(spark):
    date_formats = ("%Y-%m-%dT10:00", "%d.%m.%Y", "%m/%d/%Y", "%d %B %Y", "%B %d, %Y")
    texts = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "+12025550143",
        "202.555.0143",
        "jo@x.test",
        "JO@X.test",
        *(date(1990, 3, 15).strftime(fmt) for fmt in date_formats),
    ]
    card, hyphenated_card, phone, local_phone, lower_email, upper_email, *dates = (
        row["text"] for row in pseudonymise_texts(spark, texts)
    )
    assert (card, phone, lower_email) == (
        digits(hyphenated_card),
        "+1" + digits(local_phone),
        upper_email.lower(),
    )
    [parsed_date] = {
        datetime.strptime(text, fmt)
        for text, fmt in zip(dates, date_formats, strict=True)
    }
    assert parsed_date != datetime(1990, 3, 15)


@pytest.mark.parametrize("radices", [(26,), (3, 26), (10, 2, 5, 9)])
def test_feistel_cipher_permutes_entire_domain(spark, radices):
    domain_df = create_small_dataframe(
        spark,
        [(number,) for number in product(*map(range, radices))],
        "number array<int>",
    )
    permutation_expr = FeistelCipher(PSEUDONYM_KEY).permuted(
        "number", f"array({', '.join(map(str, radices))})", "'tweak'"
    )
    inputs, outputs = zip(
        *domain_df.selectExpr("number", permutation_expr).collect(), strict=True
    )
    assert inputs != outputs and sorted(inputs) == sorted(outputs)


def test_distinct_values_get_distinct_valid_pseudonyms(spark):
    originals = [
        [f"4000000000000{number:03}" for number in range(1000)],
        [str(date(2099, 12, 31) - timedelta(73 * step)) for step in range(1000)],
        [f"10.0.{number % 4}.{number // 4}" for number in range(1000)],
        [f"{area:03}-01-0001" for area in range(1, 900) if area != 666],
    ]
    rows = pseudonymise_texts(spark, list(map(" ".join, originals)))
    cards, dates, addresses, ssns = (row["text"].split() for row in rows)
    assert [
        len(set(pseudonyms)) for pseudonyms in (cards, dates, addresses, ssns)
    ] == list(map(len, originals))
    assert list(map(passes_luhn, cards)) == list(map(passes_luhn, originals[0]))
    assert all(1900 <= date.fromisoformat(iso_date).year <= 2099 for iso_date in dates)
    assert all(map(ipaddress.IPv4Address, addresses))
    assert not any(re.search("^(000|666|9)|-00-|-0000", ssn) for ssn in ssns)


def test_replaces_only_selected_kinds(spark):
    [row] = pseudonymise_texts(
        spark, ["+1 (202) 555-0143 192.0.2.17 2024-02-29"], kinds=["ipv4"]
    )
    assert (
        row["text"] == f"+1 (202) 555-0143 {row['pseudonyms'][0]['value']} 2024-02-29"
    )
    with pytest.raises(ValueError, match="passport"):
        pseudonymise_texts(spark, [], kinds=["passport"])


def test_edge_case_rows_and_empty_input(spark):
    long_text = (
        f"{generate_text(100_000, 1)} {'7' * 100_000} {'a.' * 50_000} 192.0.2.17"
    )
    docs = corpus(
        spark,
        [(0, None), (1, ""), (2, long_text), (2, long_text), (None, "1")],
        "pseudonyms found state n",
    )
    null_row, empty_row, long_row, duplicate_row, null_id_row = collect_sorted(
        pii.pseudonymise(docs, PSEUDONYM_KEY)
    )
    assert (null_row["text"], empty_row["text"], null_id_row["text"]) == (None, "", "1")
    assert (
        null_row["pseudonyms"]
        == empty_row["pseudonyms"]
        == null_id_row["pseudonyms"]
        == []
    )
    assert long_row == duplicate_row and long_row["text"] == long_text.replace(
        "192.0.2.17", long_row["pseudonyms"][0]["value"]
    )
    assert pseudonymise_texts(spark, []) == []


def test_query_replaces_all_injected_pii_without_python_udfs(
    spark, data_dir, documents
):
    result = queries.pseudonymised_documents(spark, data_dir)
    assert not re.search("Python|Arrow", get_physical_plan(result))
    pii_pattern = re.compile(
        r"\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+"
    )
    for row, document in zip(collect_sorted(result), documents, strict=True):
        injected_pii = pii_pattern.findall(document["text"])
        assert row["n_pii"] == len(injected_pii)
        assert not set(injected_pii) & set(pii_pattern.findall(row["text"]))
        assert pii_pattern.sub("", row["text"]) == pii_pattern.sub("", document["text"])
