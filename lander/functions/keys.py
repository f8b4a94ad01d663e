"""Column expressions over object keys and locations.

All of them are built-in Spark expressions, so they run inside whole-stage codegen
and can be applied to a table of millions of keys as cheaply as to one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_category(key: Column | str) -> Column:
    """Text before the first ``_`` of the whole key, folders included.

    A key without ``_`` is its own category; a key starting with ``_`` gives ``''``.
    Case, spaces and Unicode are kept and nothing is decoded.
    """
    return F.substring_index(_col(key), "_", 1)


def object_uri(bucket: Column | str, key: Column | str, scheme: str = "s3a://") -> Column:
    """The read location of an object: ``scheme + bucket + '/' + key``, key as stored."""
    return F.concat(F.lit(scheme), _col(bucket), F.lit("/"), _col(key))


def decode_key(key: Column | str) -> Column:
    """URL-decode a key the way object-store notifications encode it.

    ``+`` is a space and ``%XX`` are UTF-8 bytes; a ``%`` not followed by two hex
    digits stays a literal ``%`` instead of failing the job.
    """
    k = _col(key)
    escaped = F.regexp_replace(k, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(escaped), k)
