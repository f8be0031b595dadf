"""Quoting and escaping for SQL identifiers and string literals."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Backtick-quote an identifier so it can contain spaces or be a reserved word."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def literal(text: str) -> str:
    """Return `text` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
