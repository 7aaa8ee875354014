"""SQL expression builders for JSON keys and values with no fixed schema.

Members are parsed as variants to distinguish between ``2``, ``2.0`` and ``"2"``.
"""

from heliolake.functions.text import let, literal

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SUSPECT_CHAR_PATTERN = r"['\x00-\x1F]"
_VALID_STRINGS_PATTERN = r"""\A(?:[^"']++|"(?:[^"\\\x00-\x1F]++|\\[^'])*+")*+\z"""


def members(text: str) -> str:
    """Parse a JSON object as ``map<string, variant>``; null for malformed JSON, arrays and scalars.

    Duplicate keys keep their last value. The variant parser rejects objects with duplicate keys, so
    they fall back to the slower ``from_json``.
    """
    objects = f"try_cast(try_parse_json({_wrap_in_array(text)}) AS array<map<string, variant>>)"
    fast_path = let("pair", objects, "if(size(pair) = 2, pair[0], null)")
    reversed_entries = (
        f"reverse(map_entries(from_json({text}, 'map<string, variant>')))"
    )
    deduplicated = "map_from_entries(filter(entries, (e, i) -> array_position(entries.key, e.key) = i + 1))"
    return f"coalesce({fast_path}, if({is_object(text)}, {let('entries', reversed_entries, deduplicated)}, null))"


def is_object(text: str) -> str:
    """Check whether the text is a JSON object. Much cheaper than parsing it with :func:`members`."""
    # The parser used by json_array_length accepts single quotes and unescaped control characters.
    is_strict = f"NOT {text} RLIKE {literal(_SUSPECT_CHAR_PATTERN)} OR {text} RLIKE {literal(_VALID_STRINGS_PATTERN)}"
    start_pattern = literal(r"^\s*\{")
    return f"coalesce({text} RLIKE {start_pattern} AND json_array_length({_wrap_in_array(text)}) = 2 AND ({is_strict}), false)"


def is_empty_object(text: str) -> str:
    """Check whether a JSON object is empty. Assumes the text is a valid object."""
    return f"({text} RLIKE " + literal(r"^\s*\{\s*\}") + ")"


def kind(value: str) -> str:
    """Classify a variant as ``integer``, ``number``, ``boolean``, ``string``, ``null`` or ``nested``.

    Missing values return null. An integer has no fraction or exponent and fits in 64 bits.
    """
    # A variant's type name starts with BIGINT, DECIMAL, DOUBLE, BOOLEAN, STRING, VOID, ARRAY
    # or OBJECT. A list lookup evaluates it once, whereas a CASE would evaluate it per branch.
    position = (
        f"find_in_set(left(schema_of_variant({value}), 2), 'BI,DE,DO,BO,ST,VO,AR,OB')"
    )
    kinds = (
        "'integer', 'number', 'number', 'boolean', 'string', 'null', 'nested', 'nested'"
    )
    return f"get(array({kinds}), {position} - 1)"


def is_numeric(value_kind: str) -> str:
    """Check whether a :func:`kind` result is ``integer`` or ``number``."""
    return f"({value_kind} IN ('integer', 'number'))"


def scalar_text(value: str) -> str:
    """Format a number or boolean as a castable string. Numbers that overflow a double become ``Infinity``."""
    return f"""trim(BOTH '"' FROM to_json({value}))"""


def as_double(value: str) -> str:
    """Convert a number to the nearest double via a string, which is about twice as fast as a direct cast."""
    return f"double({scalar_text(value)})"


def as_text(value: str, value_kind: str) -> str:
    """Convert a string, number or boolean variant to an unquoted string."""
    return f"if({value_kind} = 'string', string({value}), {scalar_text(value)})"


def parse_key_timestamp(key_text: str) -> str:
    """Extract a key's ``timestamp`` as a bigint; null unless it is an integer member of a JSON object."""
    fast_path_pattern = literal(r'\A\{"timestamp": ?([1-9][0-9]{0,17})\}\z')
    member = f"{members(key_text)}['timestamp']"
    parsed = let(
        "stamp", member, f"if({kind('stamp')} = 'integer', bigint(stamp), null)"
    )
    return f"coalesce(try_cast(regexp_extract({key_text}, {fast_path_pattern}, 1) AS bigint), {parsed})"


def extract_raw_member(text: str, name: str) -> str:
    """Extract a member's raw text, such as ``2.50`` or ``1e3``, from a well-formed JSON object.

    Parsing loses the original formatting, so this tracks the nesting depth and splits the text at
    top-level commas and braces. The result is null if the member is missing.
    """
    depth_delta = "CASE WHEN token IN ('{', '[') THEN 1 WHEN token IN ('}', ']') THEN -1 ELSE 0 END"
    is_delimiter = (
        "if(scan.depth = 0, token = '{', scan.depth = 1 AND token IN (',', '}'))"
    )
    split_positions = f"""aggregate(tokens, struct(0 AS depth, 1 AS place, cast(array() AS array<int>) AS cuts),
        (scan, token) -> struct(scan.depth + {depth_delta} AS depth, scan.place + 1 AS place,
            if({is_delimiter}, array_append(scan.cuts, scan.place), scan.cuts) AS cuts)).cuts"""
    member_text = "array_join(slice(tokens, cuts[k] + 1, cut - cuts[k] - 1), '')"
    raw_members = let(
        "cuts",
        split_positions,
        f"transform(slice(cuts, 2, size(cuts)), (cut, k) -> {member_text})",
    )
    member_pattern = literal(rf"(?s)\A\s*+({_STRING_PATTERN})\s*+:\s*+(.*\S)")
    name_matches = (
        f"string(try_parse_json(regexp_extract(member, {member_pattern}, 1))) = {name}"
    )
    value = f"regexp_extract(try_element_at(filter({raw_members}, member -> {name_matches}), -1), {member_pattern}, 2)"
    token_pattern = literal(rf'{_STRING_PATTERN}|[^"\[\]{{}},]++|.')
    return let("tokens", f"regexp_extract_all({text}, {token_pattern}, 0)", value)


def build_timestamp_key(epoch_ms: str) -> str:
    """Build the JSON key of a sensor message."""
    return f"""concat('{{"timestamp":', string({epoch_ms}), '}}')"""


def _wrap_in_array(text: str) -> str:
    # Spark ignores trailing content after the first complete value. Requiring the text to be the
    # first of exactly two array elements rules that out.
    return f"concat('[', {text}, ',{{}}]')"
