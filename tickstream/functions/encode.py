"""Encoding of typed trades back into trade JSON.

``to_json`` escapes the symbol properly and writes the fields in the order
``p, s, t, v``: price and volume as numbers, time as an integer. Spark
spells doubles like Java (``1.0E-5``); decoders must compare values, not
text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_trade(price: str, symbol: str, ts_ms: str, volume: str) -> Column:
    """Trade JSON ``{"p":…,"s":…,"t":…,"v":…}`` from typed columns."""
    return F.to_json(
        F.struct(
            F.col(price).alias("p"),
            F.col(symbol).alias("s"),
            F.col(ts_ms).cast("bigint").alias("t"),
            F.col(volume).alias("v"),
        )
    )
