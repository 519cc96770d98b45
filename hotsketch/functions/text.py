"""Category-path cleaning as column expressions.

Catalog categories arrive as paths of camel-cased levels joined by ``|``
(``Computers&Accessories|Cables|USBCables``).  The display name used as the
counting key is the last level, spaced out for reading (``USB Cables``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_category(raw: Column) -> Column:
    """Display name of a category path.

    Null stays null and the empty string stays empty.  Otherwise, in order:
    take the last ``|``-separated level, ignoring trailing empty levels (a
    value made only of ``|`` gives the empty string); put a space after each
    ASCII capital that starts an acronym followed by a capitalised word
    (``USBCables`` -> ``USB Cables``); surround ``&`` with spaces; put a space
    after each ``,``; put a space between a lower-case ASCII letter and a
    following capital.  Nothing is trimmed or collapsed.
    """
    last = F.substring_index(F.regexp_replace(raw, r"\|+\z", ""), "|", -1)
    spaced = F.regexp_replace(last, r"([A-Z])(?=[A-Z][a-z])", "$1 ")
    spaced = F.replace(spaced, F.lit("&"), F.lit(" & "))
    spaced = F.replace(spaced, F.lit(","), F.lit(", "))
    return F.regexp_replace(spaced, r"(?<=[a-z])(?=[A-Z])", " ")


def no_category(raw: Column) -> Column:
    """Whether a category path is null or its display name is empty.  Cleaning adds
    spaces only, so just a value made of ``|`` alone has an empty name."""
    return raw.isNull() | (F.trim(raw, F.lit("|")) == "")


def department(raw: Column) -> Column:
    """The first level of a category path (the whole value if it has no ``|``)."""
    return F.substring_index(raw, "|", 1)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(text: Column) -> Column:
    """The number in ``text`` when the whole text is a decimal number, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))
