"""Stable row keys.

A row without a provider id gets a content key: the SHA-1 of its identifying
fields joined by ``|``, where a missing field is written ``None``.  The same
content therefore always gets the same key, which is what makes re-loading a
payload idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def content_key(*parts: Column | str) -> Column:
    """Lowercase hex SHA-1 of the parts joined by ``|``; NULL parts read ``None``.

    ``concat_ws`` alone skips NULLs, which would give two different contents
    the same key, hence the explicit ``coalesce``.  Plain strings are column
    names; wrap constants in ``F.lit``.
    """
    texts = [F.coalesce(_col(p).cast("string"), F.lit("None")) for p in parts]
    return F.sha1(F.concat_ws("|", *texts))


def point_id(name: Column | str, *parts: Column | str) -> Column:
    """The provider's non-empty point name, else :func:`content_key` of the parts."""
    name = _col(name)
    return F.coalesce(F.nullif(name, F.lit("")), content_key(*parts))
