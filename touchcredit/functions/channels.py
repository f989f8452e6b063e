"""Medium-to-channel mapping and channel encodings as map lookups."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchcredit.constants import (
    CHANNEL_IDS,
    MEDIUM_TO_CHANNEL,
    OTHER_CHANNEL,
    PATH_SEPARATOR,
)

# White space that Python's str.strip removes: ASCII white space, the
# information separators 0x1C-0x1F, NEL, NBSP and the Unicode space characters.
_SPACE_CLASS = (
    r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_OUTER_SPACE = rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def strip_outer_space(col: Column) -> Column:
    """Removes leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def map_channel(medium: Column, mapping: dict[str, str] | None = None) -> Column:
    """Channel of a raw medium: lower-cased and stripped, then looked up; default 'other'.

    A null medium stays null (callers apply traffic defaults first).
    """
    key = F.lower(strip_outer_space(medium))
    found = F.try_element_at(_literal_map(mapping or MEDIUM_TO_CHANNEL), key)
    return F.when(medium.isNull(), F.lit(None)).otherwise(F.coalesce(found, F.lit(OTHER_CHANNEL)))


def map_path(path: Column, mapping: dict[str, str] | None = None) -> Column:
    """Splits a text path on ' > ' and maps every piece to its channel, repeats kept."""
    pieces = F.split(path, PATH_SEPARATOR, -1)
    return F.transform(pieces, lambda m: map_channel(m, mapping))


def channel_ids(channels: Column, ids: dict[str, int] | None = None) -> Column:
    """Integer id of every channel in an array; unknown names get the id of 'other'."""
    table = ids or CHANNEL_IDS
    lookup = _literal_map(table)
    other = F.lit(table[OTHER_CHANNEL])
    return F.transform(channels, lambda c: F.coalesce(F.try_element_at(lookup, c), other).cast("int"))
