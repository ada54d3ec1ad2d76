"""Key construction.

Local ids repeat across hospitals (both have ``DEPT001``), so most keys are
qualified with the site: ``<local id>-<site>``. ``concat`` is used on purpose:
a NULL part gives a NULL key, which the history operators treat as "no key".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def qualify_key(local_id, site) -> Column:
    """``<local id>-<site>``; NULL if either part is NULL."""
    return F.concat(_col(local_id), F.lit("-"), _col(site))


def provider_key(local_id, site, first_site: str = "hos-a",
                 first_prefix: str = "H1-", other_prefix: str = "H2-") -> Column:
    """Provider ids of the transaction extracts lack the site prefix that the
    provider master carries: ``H1-`` for the first site, ``H2-`` for any other
    value, a NULL site included."""
    local_id, site = _col(local_id), _col(site)
    return (F.when(site == F.lit(first_site), F.concat(F.lit(first_prefix), local_id))
            .otherwise(F.concat(F.lit(other_prefix), local_id)))


# Claim files name their hospital in the file path; these are the path markers
# and the site labels the claim tables use for them.
CLAIM_FILE_SITES = (("hospital1", "hosa"), ("hospital2", "hosb"))


def site_from_path(path, rules=CLAIM_FILE_SITES) -> Column:
    """Site label from a landed file's path: the first rule whose marker the
    path contains (case-sensitive) wins; NULL when none matches."""
    path = _col(path)
    expr = None
    for marker, site in rules:
        cond = path.contains(marker)
        expr = F.when(cond, F.lit(site)) if expr is None else expr.when(cond, F.lit(site))
    return expr.otherwise(F.lit(None).cast("string"))
