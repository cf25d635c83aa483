"""Request rows for readers who may not see client addresses."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_digest(text: Column, key: str) -> Column:
    """HMAC-SHA-256 of a text in hex digits. The plan holds the padded key, so keep plans of this column private."""
    secret = key.encode()
    secret = hashlib.sha256(secret).digest() if len(secret) > 64 else secret
    inner, outer = (F.lit(bytes(b ^ pad for b in secret.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def with_pseudonyms(requests: DataFrame, key: str) -> DataFrame:
    """requests with ``client`` in place of ``ip``.

    One address has one pseudonym under a key, in every run and table. Without the
    key nobody can tell which address it is, not even by trying all. '' stays ''.
    """
    if not key:
        raise ValueError("a secret key is needed to make pseudonyms")
    client = F.when(F.col("ip") == "", F.lit("")).otherwise(keyed_digest(F.col("ip"), key))
    return requests.select(client.alias("client"), *[c for c in requests.columns if c != "ip"])
