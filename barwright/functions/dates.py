"""Date parsing that never fails a query: bad text becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_date_prefix(text: Column) -> Column:
    """Date from the first 10 characters as YYYY-MM-DD; null if not a real date."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(head, "yyyy-MM-dd"))


def flexible_date(text: Column) -> Column:
    """Date from 'YYYY-MM-DD', with a real time after a space or T if any, or 'MM/DD/YYYY'; null otherwise."""
    iso = F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?\z"),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )
    us = F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
                F.try_to_date(text, "MM/dd/yyyy"))
    return F.coalesce(iso, us)


def bar_date(ts: Column) -> Column:
    """Calendar date of a zone-less bar timestamp (its date part)."""
    return F.to_date(ts)
