"""Column expressions that read wiki markup.

Everything here returns a ``Column`` built from Spark's own expressions, so it
runs inside whole-stage code generation on the executors and never calls
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default patterns of the ranking jobs: a page title is the text between
# lower-case <title> tags, a link is the text between [[ and ]]; both take the
# shortest match and may span line breaks.
TITLE_PATTERN = r"(?s)<title>(.*?)</title>"
LINK_PATTERN = r"(?s)\[\[(.*?)\]\]"

# Site-relative link pattern for raw HTML pages: the body of href="/...".
HREF_PATTERN = r'href="/([^"]*?)"'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def find_all(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Every non-overlapping match of ``pattern`` in ``text``, left to right.

    Returns the chosen capture group of each match as ``array<string>``; a
    null text gives an empty array.
    """
    return F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(pattern), F.lit(group)),
        F.array().cast("array<string>"),
    )


def drop_trailing_empty(items: Column | str) -> Column:
    """Remove the empty strings at the end of a string array.

    Earlier empty strings stay, so ``['', 'A', '']`` becomes ``['', 'A']`` and
    ``['', '']`` becomes ``[]``.  This is how a link list written as
    ``A&&B&&`` reads back when split on ``&&``.
    """
    arr = _col(items)
    # 1-based position, counted from the end, of the last non-empty element.
    from_end = F.array_position(F.reverse(F.transform(arr, lambda x: x != F.lit(""))), True)
    keep = F.when(from_end == 0, F.lit(0)).otherwise(F.size(arr) - from_end + 1)
    # Most lists end in a non-empty element and are returned as they are;
    # only the others pay for the element-wise scan.
    return (
        F.when(F.size(arr) == 0, arr)
        .when(F.try_element_at(arr, F.lit(-1)) != F.lit(""), arr)
        .otherwise(F.slice(arr, 1, keep))
    )


def page_titles(text: Column | str, pattern: str = TITLE_PATTERN) -> Column:
    """All title matches of a line, verbatim, duplicates kept."""
    return find_all(text, pattern)


def page_links(text: Column | str, pattern: str = LINK_PATTERN) -> Column:
    """The link list that every title of a line receives.

    These are all link bodies of the line, in order and verbatim, without the
    empty bodies at the end of the list.
    """
    return drop_trailing_empty(find_all(text, pattern))
