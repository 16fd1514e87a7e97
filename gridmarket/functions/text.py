"""Text expressions for codes as landed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode space separators (such as the
# no-break space U+00A0) included.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def normalize_code(c: Column) -> Column:
    """A code with edge white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(c, _EDGE_SPACE, ""))
