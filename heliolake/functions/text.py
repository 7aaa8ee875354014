"""Helpers for building SQL expressions safely."""

from collections.abc import Iterable, Mapping


def literal(text: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
    return f"'{escaped}'"


def literal_list(texts: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals, for use in ``IN`` or ``array``."""
    return ", ".join(map(literal, texts))


def lookup(mapping: Mapping[str, Iterable[str]]) -> str:
    """Build a ``map<string, array<string>>`` literal."""
    entries = (
        f"{literal(key)}, array({literal_list(values)})"
        for key, values in mapping.items()
    )
    return f"map({', '.join(entries)})"


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``, so an expensive expression is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
