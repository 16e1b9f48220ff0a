"""Counts and digests of findings, as built-in column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_of(findings: Column, kind: str) -> Column:
    """How many findings are of ``kind``."""
    return F.size(F.filter(findings, lambda f: f["kind"] == kind)).cast("long")


def listed(findings: Column, kinds: Sequence[str] | None = None) -> Column:
    """``kind:start:end`` of the findings (of ``kinds``, if given), joined by commas."""
    if kinds is not None:
        findings = F.filter(findings, lambda f: f["kind"].isin(*kinds))
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
