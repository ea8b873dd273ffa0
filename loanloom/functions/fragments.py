"""Helpers for building Spark SQL expression strings.

Transformations applied to every column of a wide table are written as SQL strings. Each expression then costs
one JVM call instead of one per operator, which keeps planning time flat as tables widen.
"""

from collections.abc import Callable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def cast_to_string(name: str) -> str:
    """Build SQL that casts a column of any type to string."""
    return f"cast({quoted(name)} AS string)"


def matches(text: str, pattern: str) -> str:
    """Build SQL that checks whether `text` fully matches `pattern`."""
    return f"({text} RLIKE {_anchor_pattern(pattern)})"


def extract_full_match(text: str, pattern: str) -> str:
    """Build SQL that returns `text` if it fully matches `pattern`, else an empty string. Evaluates `text` once."""
    return f"regexp_extract({text}, {_anchor_pattern(pattern)}, 0)"


def replace_all(text: str, pattern: str, replacement: str = "") -> str:
    """Build SQL that replaces every match of `pattern` in `text`."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def apply_without_codegen(text: str, build_expr: Callable[[str], str]) -> str:
    """Build SQL that evaluates `build_expr(text)` without codegen, converting an empty result to null.

    Use this for long expressions that few values need. A lambda keeps the expression out of the generated code.
    Inlining it for every column of a wide table makes a method too large for the JVM to compile, slowing all rows.
    """
    return f"get(array_remove(transform(array({text}), _text -> {build_expr('_text')}), ''), 0)"


def _anchor_pattern(pattern: str) -> str:
    return literal(rf"\A(?:{pattern})\z")
