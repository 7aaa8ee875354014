"""Format readings for display on panels. Numeric strings are rounded directly from their decimal digits."""


def fixed(number: str, decimals: int = 1) -> str:
    """Format a number to exactly ``decimals`` places, rounding half away from zero; never ``-0.0``."""
    as_double = f"try_cast({number} AS double)"
    overflow_fallback = (
        f"if({as_double} IS NULL, null, format_string('%.{decimals}f', {as_double}))"
    )
    return f"coalesce(string(try_cast({number} AS decimal(38, {decimals}))), {overflow_fallback})"


def format_panel_value(text: str, kind: str) -> str:
    """Format whole numbers with no decimals, others with one, booleans as ``True``/``False``, strings as is."""
    return f"""CASE WHEN {kind} = 'boolean' THEN if({text} = 'true', 'True', 'False')
        WHEN {kind} <> 'number' THEN {text}
        WHEN try_cast({text} AS double) % 1 = 0 THEN substring_index({fixed(text)}, '.', 1)
        ELSE {fixed(text)} END"""


def with_unit(text: str, unit: str) -> str:
    """Append a space and the unit to the text, unless the unit is null or empty."""
    return f"concat({text}, if({unit} <> '', concat(' ', {unit}), ''))"
