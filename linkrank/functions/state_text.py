"""Column expressions for the saved-state and ranking text formats.

A saved ranked graph holds one page per line::

    title<#link1&&link2&&...<TAB>rank      a page with links
    title<TAB>rank                         a page without links

and a ranking holds ``title<TAB>rank`` lines.  The helpers here split and
build those lines with built-in string functions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkrank.functions.wiki import drop_trailing_empty

# Separators of the saved-state text form.
TITLE_SEP = "<#"
LINK_SEP = "&&"
FIELD_SEP = "\t"

# A readable rank: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; surrounding white space is ignored.
RANK_TEXT_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_field_sep(value: Column | str) -> Column:
    return F.instr(_col(value), FIELD_SEP) > 0


def head_text(value: Column | str) -> Column:
    """The text before the first tab, or the whole value if there is none."""
    return F.substring_index(_col(value), FIELD_SEP, 1)


def rank_field(value: Column | str) -> Column:
    """The text after the first tab up to any next tab; null without a tab."""
    v = _col(value)
    after = F.substr(v, F.instr(v, FIELD_SEP) + 1)
    return F.when(has_field_sep(v), F.substring_index(after, FIELD_SEP, 1))


def parse_rank(text: Column | str) -> Column:
    """Read a rank field as a finite double, or null if it is not a number.

    Only plain decimal text is accepted (``0.25``, ``-1``, ``4.12E-4``, with
    white space around it); ``NaN``, ``Infinity``, ``1,5``, hex floats and
    values that overflow to infinity give null.
    """
    number = F.regexp_extract(_col(text), RANK_TEXT_PATTERN, 1)
    value = F.nullif(number, F.lit("")).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def title_of_head(head: Column | str) -> Column:
    """The page title: the head's text before its first ``<#``."""
    return F.substring_index(_col(head), TITLE_SEP, 1)


def link_text_of_head(head: Column | str) -> Column:
    """Everything after the head's first ``<#``; empty if it has none."""
    h = _col(head)
    pos = F.instr(h, TITLE_SEP)
    return F.when(pos > 0, F.substr(h, pos + F.lit(len(TITLE_SEP)))).otherwise(F.lit(""))


def links_of_head(head: Column | str) -> Column:
    """The link list of a head, split on ``&&``.

    The list ends at any further ``<#``.  Empty parts at the end are dropped
    and earlier ones kept, so a head without ``<#`` or with nothing after it
    has no links.
    """
    text = F.substring_index(link_text_of_head(head), TITLE_SEP, 1)
    return drop_trailing_empty(F.split(text, LINK_SEP))


def rank_text(rank: Column | str) -> Column:
    """Decimal text of a double that reads back as exactly the same value."""
    return _col(rank).cast("string")


def state_line(title: Column | str, links: Column | str, rank: Column | str) -> Column:
    """Build a saved-state line from a typed page."""
    t, lk, r = _col(title), _col(links), _col(rank)
    head = F.when(F.size(lk) > 0, F.concat(t, F.lit(TITLE_SEP), F.array_join(lk, LINK_SEP))).otherwise(t)
    return F.when(r.isNull(), head).otherwise(F.concat(head, F.lit(FIELD_SEP), rank_text(r)))


def ranking_line(title: Column | str, rank: Column | str) -> Column:
    """Build a ``title<TAB>rank`` line; a null rank gives the title alone."""
    t, r = _col(title), _col(rank)
    return F.when(r.isNull(), t).otherwise(F.concat(t, F.lit(FIELD_SEP), rank_text(r)))


def holds_line_break_or_tab(text: Column | str) -> Column:
    return _col(text).rlike(r"[\t\n\r]")


def state_line_holdable(title: Column | str, links: Column | str, rank: Column | str | None = None) -> Column:
    """True if a page survives the saved-state text form.

    The page's title and links must read back as they are, which fails if a
    separator occurs in them, arises where two of them meet, or follows the
    last link; no part may hold a tab or a line break; and a rank, if given,
    must be null or finite.
    """
    t, lk = _col(title), _col(links)
    head = F.when(F.size(lk) > 0, F.concat(t, F.lit(TITLE_SEP), F.array_join(lk, LINK_SEP))).otherwise(t)
    same = (title_of_head(head) == t) & (links_of_head(head) == lk) & ~holds_line_break_or_tab(head)
    if rank is None:
        return same
    r = _col(rank)
    return same & (r.isNull() | (~F.isnan(r) & (F.abs(r) < F.lit(float("inf")))))
