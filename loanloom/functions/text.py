"""Text cleaning for ids, categories and free text.

The patterns use possessive quantifiers to avoid backtracking and stack overflows on very long inputs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from loanloom.functions.fragments import (
    cast_to_string,
    matches,
    apply_without_codegen,
    replace_all,
)

# Sequences normalised to a space: two kinds of mojibake and the no-break space.
SPACE_LOOKALIKES = ("Ã‚", "Ã¯Â»Â¿", "\u00a0")

_NON_PRINTABLE_CHARS = r"\p{C}++"
_SPACE_RUN = f"(?:{'|'.join(SPACE_LOOKALIKES)}| )++"

_LEADING_UNDERSCORES = r"\A_++"
_TRAILING_UNDERSCORES_AND_SUFFIX = r"_++p?_*+\z"
_REPEATED_UNDERSCORES = r"(?<=_)_++"
_STRAY_UNDERSCORES = (
    f"{_LEADING_UNDERSCORES}|{_TRAILING_UNDERSCORES_AND_SUFFIX}|{_REPEATED_UNDERSCORES}"
)

# Fast path for printable ASCII words joined by single spaces or underscores. Most values match,
# so one regex check avoids three replacements.
_WORD_PATTERN = "[!-^`-~]++"
_CLEAN_TEXT_PATTERN = f"{_WORD_PATTERN}(?:[ _]{_WORD_PATTERN})*+(?<!_p)"


def strip_garbage(column: str) -> Column:
    """Remove non-printable characters, normalise space look-alikes, then collapse and trim spaces.

    Tabs and line breaks are non-printable, so the text around them is joined. Empty results become null.
    """
    return expr(f"nullif({_normalise_whitespace(cast_to_string(column))}, '')")


def tidy_underscores(column: str) -> Column:
    """Collapse repeated underscores, trim them from both ends and drop one `_p` suffix. Empty results become null."""
    return expr(
        f"nullif({replace_all(cast_to_string(column), _STRAY_UNDERSCORES)}, '')"
    )


def clean(column: str) -> Column:
    """Apply silver-layer text cleaning: `strip_garbage`, then `tidy_underscores`.

    Each step runs once, so this is not idempotent: `a_p_p` becomes `a_p`, and a second pass gives `a`.
    """
    text = cast_to_string(column)
    return expr(
        f"if({matches(text, _CLEAN_TEXT_PATTERN)}, {text}, {apply_without_codegen(text, cleaned_fragment)})"
    )


def cleaned_fragment(text: str) -> str:
    """Build the SQL for `clean`, for use in other expressions. Empty strings are not converted to null."""
    return replace_all(_normalise_whitespace(text), _STRAY_UNDERSCORES)


def _normalise_whitespace(text: str) -> str:
    return (
        f"trim({replace_all(replace_all(text, _NON_PRINTABLE_CHARS), _SPACE_RUN, ' ')})"
    )
