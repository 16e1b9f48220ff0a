"""Column expressions of the reporting rules.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation on the JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one value of the activity flag that means "active"; case and blanks count.
ACTIVE_FLAG = "Y"

# The values the declared CHAR(1) flag may take.
VALID_FLAGS = ("Y", "N")


def is_active(flag: Column | str = "is_active") -> Column:
    """True only when the flag is exactly ``'Y'``; NULL, ``'y'``, ``'Y '`` are false."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    return F.coalesce(flag == F.lit(ACTIVE_FLAG), F.lit(False))


def shown_if_active(value: Column | str, flag: Column | str = "is_active") -> Column:
    """The value where the branch is active, else a NULL of the same type.

    This masks a value; it never filters the row.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.when(is_active(flag), value)
