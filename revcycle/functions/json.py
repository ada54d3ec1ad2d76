"""Access to fields of landed JSON documents.

Registry and code-set services return JSON. Documents are parsed with
``from_json`` against a declared schema; objects whose keys vary are read as
``map<string,string>`` so that an absent key (default applies) can be told
apart from a key holding JSON ``null`` (stays NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_field(m, key: str, default: str | None = "") -> Column:
    """Value of ``key`` in a parsed JSON object held as a map.

    An absent key, or an absent object, gives ``default``; a key that holds
    JSON ``null`` gives NULL.
    """
    m = _col(m)
    present = F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))
    return F.when(present, m.getItem(key)).otherwise(F.lit(default))
