"""Text rules: the missing-value marker and display title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upstream writes a missing category code or brand as this five-character
# text, quotes included.  The three-letter NaN and the empty string are values.
MISSING_MARKER = '"NaN"'

# Maximal runs of letters or digits, and runs of anything else.  Combining
# marks are neither letter nor digit, so they fall in the "other" runs.
WORD_RUNS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
DOTTED_I = "\u0130"
_WORD_START = r"^[\p{L}\p{N}]"


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs are kept)."""
    return F.btrim(col, F.lit(" "))


def is_missing_marker(col: Column) -> Column:
    """True when the value, stripped of spaces, is the missing marker."""
    return strip_spaces(col) == F.lit(MISSING_MARKER)


def title_case(col: Column) -> Column:
    """Capitalise every letter-or-digit run: ``foo-bar`` -> ``Foo-Bar``.

    Each run of letters or digits gets an upper-case first character and a
    lower-case rest; runs of other characters are kept.  Unlike Spark's
    ``initcap``, a word starts after any non-alphanumeric character, not only
    after a space.  A letter that would turn into several characters (such as the
    German sharp s) is kept, so applying the rule twice changes nothing.  NULL
    stays NULL and the empty string stays empty.
    """
    runs = F.regexp_extract_all(col, F.lit(WORD_RUNS), 0)

    def cap(run: Column) -> Column:
        first = F.substring(run, 1, 1)
        head = F.when(F.length(F.upper(first)) == 1, F.upper(first)).otherwise(first)
        # The dotted capital I is the only letter that grows in lower case.
        rest = F.array_join(F.transform(F.split(F.substring(run, 2, 2147483647), DOTTED_I), F.lower), DOTTED_I)
        return F.when(run.rlike(_WORD_START), F.concat(head, rest)).otherwise(run)

    return F.array_join(F.transform(runs, cap), "")
