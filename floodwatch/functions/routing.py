"""Key routing: which stored report column a window's key lands in.

The stored report has three key columns, ``protocol``, ``ip`` and ``port``. The
monitor fills them by the key's shape, testing in order and keeping the first
whole-string match. The address shape needs three digits in each of the first
three parts and its separators match any character, so ``10.0.0.1`` and IPv6
addresses match nothing and land in no column. ``dimension`` routing instead puts
every key in the column of its own analysis.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string shapes, tested in this order (the first match wins):
#   ip: three digits, any character, three digits, any character, three digits,
#       any character, one or more digits;
#   port: one or more ASCII digits;
#   protocol: one or more of [A-Za-z0-9_].
IP_SHAPE = r"(?s)\A[0-9]{3}.[0-9]{3}.[0-9]{3}.[0-9]+\z"
PORT_SHAPE = r"\A[0-9]+\z"
PROTOCOL_SHAPE = r"\A[A-Za-z0-9_]+\z"

# Report column for each analysis under dimension routing.
DIMENSION_COLUMN = {"src": "ip", "dst_port": "port", "proto": "protocol"}

ROUTED_COLUMNS = ("protocol", "ip", "port")


def key_shape(key: Column) -> Column:
    """``'ip'``, ``'port'``, ``'protocol'`` or null, by the key's shape."""
    return (
        F.when(key.rlike(IP_SHAPE), F.lit("ip"))
        .when(key.rlike(PORT_SHAPE), F.lit("port"))
        .when(key.rlike(PROTOCOL_SHAPE), F.lit("protocol"))
    )


def routed_columns(key: Column | str, dimension: Column | str | None = None, routing: str = "pattern") -> list[Column]:
    """The ``protocol``, ``ip`` and ``port`` columns for a key; at most one is set."""
    key = F.col(key) if isinstance(key, str) else key
    if routing == "pattern":
        target = key_shape(key)
    elif routing == "dimension":
        if dimension is None:
            raise ValueError("dimension routing needs the dimension column")
        dim = F.col(dimension) if isinstance(dimension, str) else dimension
        target = F.when(dim == "src", F.lit("ip")).when(dim == "dst_port", F.lit("port")).when(dim == "proto", F.lit("protocol"))
    else:
        raise ValueError(f"unknown routing {routing!r}")
    return [F.when(target == name, key).alias(name) for name in ROUTED_COLUMNS]
