"""Run settings: the reporting date and the lineage stamps written on outputs.

Operators never read the clock; these values are passed in.  The defaults are
those of the standard reports over the delivered data set.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunSettings:
    as_of: dt.date = dt.date(2026, 12, 31)
    download_date: dt.date = dt.date(2027, 1, 4)
    transform_date: dt.date = dt.date(2027, 1, 4)
    provider_version: str = "0.2.61"
    crypto_download_date: dt.date = dt.date(2025, 4, 5)


DEFAULTS = RunSettings()
