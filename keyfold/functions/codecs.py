"""Binary codecs of the topics' values.

Counts travel as 8-byte big-endian two's-complement integers, the wire form
of a ``long`` value serializer.  Both directions are hex string expressions,
so they stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_to_bytes(n: Column) -> Column:
    """A bigint as 8 big-endian bytes (``hex`` of a long is two's complement)."""
    return F.unhex(F.lpad(F.hex(n), 16, "0"))


def bytes_to_long(b: Column) -> Column:
    """8 big-endian bytes as a signed bigint; null unless exactly 8 bytes."""
    return F.when(F.octet_length(b) == 8,
                  F.conv(F.hex(b), 16, -10).cast("bigint"))


def text_to_bytes(s: Column) -> Column:
    """Text as its UTF-8 bytes (the empty string gives zero-length bytes)."""
    return F.encode(s, "UTF-8")
