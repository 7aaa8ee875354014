"""Format-preserving pseudonymisation of PII in pure Spark SQL, without a shuffle.

Each value is matched by regex, validated, and mapped through a keyed Feistel permutation over the values
of its kind. Equal values get the same pseudonym across documents and runs, regardless of separators.
Distinct values remain distinct, and each pseudonym passes the same validation as its original.

=========  ==================================================  =====================================
Kind       Validation                                          Preserved
=========  ==================================================  =====================================
email      a Latin letter or digit before the ``@``            domain, punctuation, case
iban       check digits (mod 97)                               country, letter and digit positions
card       13 to 19 digits, the first from 2 to 6; Luhn check  first digit, grouping
account    any other 16 digits, such as a mistyped card        first digit, grouping, Luhn remainder
ssn        an area, group and serial that can be issued        hyphens
date       a valid calendar date from 1900 to 2099             date format
phone      North American form, or ``+`` and 8 to 15 digits    country code, separators
ipv4       four octets from 0 to 255                           digit count of each octet
=========  ==================================================  =====================================
"""

from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from heliolake.functions.text import let, literal, quoted
from heliolake.llm.feistel import SYMBOL_PATTERN, FeistelCipher, interleave
from heliolake.llm.frames import append_struct_fields

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
# The radices multiply to the number of days in the range, so every digit pair maps to a valid date.
_DAY_RADICES = 17, 4297
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# Calling codes are prefix-free: those listed have one or two digits, and all others have three.
_COUNTRY_CODE_PATTERN = (
    r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
)


class PiiFormat(NamedTuple):
    """One format of a PII kind. ``valid`` and the result of ``pseudonym`` are SQL expressions over ``found``."""

    kind: str
    pattern: str
    valid: str
    pseudonym: Callable[[FeistelCipher], str]


def _luhn_remainder(number: str) -> str:
    digits = f"cast(reverse(regexp_extract_all({number}, '[0-9]', 0)) AS array<int>)"
    weighted_digits = f"transform({digits}, (d, place) -> if(place % 2 = 0, d, 2 * d - if(d > 4, 9, 0)))"
    return f"aggregate({weighted_digits}, 0, (total, d) -> total + d) % 10"


def _iban_remainder(iban: str) -> str:
    symbols = (
        f"regexp_extract_all(concat(substr({iban}, 5), left({iban}, 4)), '[A-Z0-9]', 0)"
    )
    merge_expr = (
        "(rest * if(symbol < 'A', 10, 100) + cast(conv(symbol, 36, 10) AS int)) % 97"
    )
    return f"aggregate({symbols}, 0, (rest, symbol) -> {merge_expr})"


def _pseudonymise_email(cipher: FeistelCipher) -> str:
    local_part = "substring_index(found, '@', 1)"
    domain = "substring_index(found, '@', -1)"
    return f"concat({cipher.scrambled(local_part, f'lower({domain})')}, '@', {domain})"


def _pseudonymise_iban(cipher: FeistelCipher) -> str:
    remainder = _iban_remainder("concat(left(found, 2), '00', account)")
    formatted = f"format_string('%s%02d%s', left(found, 2), 98 - {remainder}, account)"
    return let(
        "account", cipher.scrambled("substr(found, 5)", "left(found, 2)"), formatted
    )


def _pseudonymise_card(cipher: FeistelCipher) -> str:
    middle_digits = cipher.scrambled(
        "substr(found, 2, length(found) - 2)", "concat(left(found, 1), remainder)"
    )
    check_digit = f"pmod(remainder - {_luhn_remainder('concat(body, 0)')}, 10)"
    formatted = let(
        "body",
        f"concat(left(found, 1), {middle_digits})",
        f"concat(body, {check_digit})",
    )
    return let("remainder", _luhn_remainder("found"), formatted)


def _pseudonymise_ssn(cipher: FeistelCipher) -> str:
    digits = "array(given[0] - if(given[0] > 666, 2, 1), given[1] - 1, given[2] - 1)"
    formatted = "format_string('%03d-%02d-%04d', n[0] + if(n[0] >= 665, 2, 1), n[1] + 1, n[2] + 1)"
    permuted = let(
        "n", cipher.permuted(digits, "array(898, 99, 9999)", "'ssn'"), formatted
    )
    return let("given", "cast(split(found, '-') AS array<int>)", permuted)


def _pseudonymise_phone(cipher: FeistelCipher) -> str:
    national_number = cipher.scrambled("substr(found, length(country) + 1)", "'phone'")
    country_code = f"regexp_extract(found, {literal(_COUNTRY_CODE_PATTERN)}, 0)"
    return let("country", country_code, f"concat(country, {national_number})")


def _pseudonymise_ipv4(cipher: FeistelCipher) -> str:
    min_value = "array(0, 10, 100)[length(octet) - 1]"
    radix = "array(10, 90, 156)[length(octet) - 1]"
    digits = f"transform(octets, octet -> cast(octet AS int) - {min_value})"
    permuted = cipher.permuted(digits, f"transform(octets, octet -> {radix})", "'ipv4'")
    formatted = (
        f"array_join(zip_with(octets, {permuted}, (octet, n) -> n + {min_value}), '.')"
    )
    return let("octets", "split(found, '[.]')", formatted)


def _build_date_format(pattern: str, date_format: str) -> PiiFormat:
    parsed_date, (high_radix, low_radix) = (
        f"try_to_date(found, '{date_format}')",
        _DAY_RADICES,
    )

    def pseudonymise_date(cipher: FeistelCipher) -> str:
        digits = f"array(since div {low_radix}, since % {low_radix})"
        permuted = cipher.permuted(
            digits, f"array({high_radix}, {low_radix})", "'date'"
        )
        formatted = f"date_format(date_add(DATE '{_FIRST_DAY}', n[0] * {low_radix} + n[1]), '{date_format}')"
        return let(
            "since",
            f"datediff({parsed_date}, DATE '{_FIRST_DAY}')",
            let("n", permuted, formatted),
        )

    return PiiFormat(
        "date",
        pattern,
        f"{parsed_date} BETWEEN DATE '{_FIRST_DAY}' AND DATE '{_LAST_DAY}'",
        pseudonymise_date,
    )


_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SIXTEEN_DIGIT_PATTERN = r"\d{16}|\d{4}(?:[ -]\d{4}){3}"
# Order matters: the first format that matches and validates a value determines its kind.
FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}0-9._%+-]{1,64}+@[\p{L}0-9-]{1,63}+(?:\.[\p{L}0-9-]{1,63}+){1,8}",
        f"substring_index(found, '@', 1) RLIKE {literal(SYMBOL_PATTERN)}",
        _pseudonymise_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        f"{_iban_remainder('found')} = 1",
        _pseudonymise_iban,
    ),
    PiiFormat(
        "card",
        rf"(?=[2-6])(?:\d{{13,19}}|{_SIXTEEN_DIGIT_PATTERN}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}})",
        f"{_luhn_remainder('found')} = 0",
        _pseudonymise_card,
    ),
    PiiFormat("account", _SIXTEEN_DIGIT_PATTERN, "true", _pseudonymise_card),
    PiiFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        "found NOT RLIKE '^(000|666|9)|-00-|-0000'",
        _pseudonymise_ssn,
    ),
    _build_date_format(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    _build_date_format(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    _build_date_format(r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    _build_date_format(r"\d\d/\d\d/\d{4}", "dd/MM/yyyy"),
    _build_date_format(rf"\d\d? {_MONTH_PATTERN} \d{{4}}", "d MMMM yyyy"),
    _build_date_format(rf"{_MONTH_PATTERN} \d\d?, \d{{4}}", "MMMM d, yyyy"),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}|\+[2-9](?:[ ()-]{0,2}\d){7,14}",
        "true",
        _pseudonymise_phone,
    ),
    PiiFormat(
        "ipv4",
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
        "true",
        _pseudonymise_ipv4,
    ),
)
KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))


def pseudonymise(
    docs: DataFrame, key: str, text_col: str = "text", kinds: Collection[str] = KINDS
) -> DataFrame:
    """Replace PII throughout each text and add ``pseudonyms``, the (kind, value) replacements in order.

    Values that fail validation and all surrounding text are left unchanged. Null texts remain null and
    have no pseudonyms. Dates with slashes are parsed month-first where possible, so two dates can collide
    on one pseudonym if a corpus uses both orders. As with any random permutation, about one value per
    format maps to itself. A hash of the key appears in the query plan, so treat plans and event logs
    as being as sensitive as the key.
    """
    if unknown_kinds := set(kinds) - set(KINDS):
        raise ValueError(f"unknown kinds: {sorted(unknown_kinds)}")
    cipher = FeistelCipher(key)
    text = f"cast({quoted(text_col)} AS string)"
    pattern = literal(_build_pii_pattern())
    when_clauses = " ".join(
        f"WHEN found RLIKE {literal(f'^(?:{fmt.pattern})$')} AND {fmt.valid} THEN "
        + (
            _value(literal(fmt.kind), fmt.pseudonym(cipher))
            if fmt.kind in kinds
            else _value()
        )
        for fmt in FORMATS
    )
    replacements = f"transform(regexp_extract_all({text}, {pattern}, 0), found -> CASE {when_clauses} ELSE {_value()} END)"

    def build_output_struct(new_text: str, pseudonyms: str) -> str:
        return (
            f"named_struct({literal(text_col)}, {new_text}, 'pseudonyms', {pseudonyms})"
        )

    rewritten_text = interleave(f"split({text}, {pattern}, -1)", "replaced.value")
    result_expr = let(
        "replaced",
        replacements,
        build_output_struct(
            rewritten_text, "filter(replaced, each -> each.kind IS NOT NULL)"
        ),
    )
    return append_struct_fields(
        docs,
        expr(
            f"if({text} RLIKE '[0-9@]', {result_expr}, {build_output_struct(text, 'array()')})"
        ),
    )


def _value(kind: str = "cast(NULL AS string)", value: str = "found") -> str:
    return f"named_struct('kind', {kind}, 'value', {value})"


def _build_pii_pattern() -> str:
    """Build a regex matching any PII format, except inside a longer word or number. A time may follow a date."""
    email_pattern, *other_patterns = dict.fromkeys(fmt.pattern for fmt in FORMATS)
    alternation = f"{email_pattern}|(?=[0-9A-Z+(])(?:{'|'.join(other_patterns)})"
    return rf"(?<![A-Za-z0-9])(?!(?<=\d\.)\d)(?:{alternation})(?=T\d\d:|(?![A-Za-z0-9]|\.\d))"
