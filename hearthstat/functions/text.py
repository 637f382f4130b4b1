"""String expressions for normalizing names and identifiers and formatting numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from hearthstat.functions.expressions import literal

_PLAIN_WORDS_PATTERN = literal(r"\A[A-Za-z ]*\z")
_LETTER_RUNS_PATTERN = literal(r"\p{L}+|\P{L}+")
_STARTS_WITH_LETTER_PATTERN = literal(r"^\p{L}")
# Up to 18 digits, which always fit in a bigint, plus an optional ".0" suffix from float columns.
_INTEGER_PATTERN = literal(r"\A *([0-9]{1,18})(?:\.0)? *\z")


def title_case(text: str) -> Column:
    """Capitalise after every non-letter, not only after spaces: `gr.NUTS` becomes `Gr.Nuts`."""
    capitalised = "concat(upper(left(run, 1)), lower(substring(run, 2)))"
    runs = f"regexp_extract_all({text}, {_LETTER_RUNS_PATTERN}, 0)"
    cased_runs = f"transform({runs}, run -> if(run RLIKE {_STARTS_WITH_LETTER_PATTERN}, {capitalised}, run))"
    return expr(
        f"if({text} RLIKE {_PLAIN_WORDS_PATTERN}, initcap({text}), array_join({cased_runs}, ''))"
    )


def normalize_key(text: str) -> Column:
    """Parse an identifier such as `12`, ` 12 ` or `12.0` as a bigint, or return null if invalid."""
    return expr(f"bigint(nullif(regexp_extract({text}, {_INTEGER_PATTERN}, 1), ''))")


def slice_key(text: str, slices: Sequence[tuple[int, int]]) -> Column:
    """Build a key by concatenating zero-based, half-open slices of `text`."""
    parts = (
        f"substring({text}, {start + 1}, {stop - start})" for start, stop in slices
    )
    return expr(f"concat({', '.join(parts)})")


def cell_label(attributes: Sequence[str]) -> str:
    """Build a `|`-delimited label expression: null if any attribute is null, `all` if empty."""
    return (
        "("
        + (" || '|' || ".join(f"string({name})" for name in attributes) or "'all'")
        + ")"
    )


def format_stat(value: str, digits: int, template: str = "{}") -> Column:
    """Format a number using half-even rounding and a `template` such as `({})` or `{}%`."""
    pattern = literal(template.replace("%", "%%").format(f"%.{digits}f"))
    return expr(
        f"if({value} IS NULL, NULL, format_string({pattern}, bround({value}, {digits})))"
    )
