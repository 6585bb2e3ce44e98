"""Message encoding: seven position fields joined by single spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order of the fields inside a message value.
VALUE_FIELDS = ("latitude", "longitude", "altitude", "speed",
                "aircraft_model", "origin", "destination")


def utf8_text(raw: Column) -> Column:
    """Bytes decoded as UTF-8; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(raw.cast("string"))


def encode_value(*fields: Column) -> Column:
    """Join the fields with one space each.  Nulls become empty text so every
    field keeps its slot (``concat_ws`` alone would skip them)."""
    return F.concat_ws(" ", *[F.coalesce(f, F.lit("")) for f in fields])


def split_value(value: Column) -> Column:
    """Split at every single space: two spaces make an empty slot."""
    return F.split(value, " ", -1)
