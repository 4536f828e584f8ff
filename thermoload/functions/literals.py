"""Quoting helpers for embedding Python values in SQL."""


def sql_string_literal(value: str) -> str:
    """Escape and quote a value as a Spark SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def quote_identifier(name: str) -> str:
    """Backtick-quote each part of a dot-separated catalog identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))
