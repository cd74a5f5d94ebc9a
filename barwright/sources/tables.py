"""Access to the input tables of one data folder.

Each table is a Parquet dataset named ``<name>.parquet`` under a root folder
(a single file or a directory of part files).  Readers only declare the scan;
Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "sources", "listing_files", "listings", "profiles", "quotes",
    "crypto_files", "crypto_lines", "store_files", "store_lines", "stored_bars", "trading_days",
)


@dataclass(frozen=True)
class Tables:
    """The input tables under ``root``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    # Configuration tables: a handful of rows that do not grow with the data.
    def sources(self) -> DataFrame:
        return self.read("sources")

    def listing_files(self) -> DataFrame:
        return self.read("listing_files")

    # Data tables: grow with the data.
    def listings(self) -> DataFrame:
        return self.read("listings")

    def profiles(self) -> DataFrame:
        return self.read("profiles")

    def quotes(self) -> DataFrame:
        return self.read("quotes")

    def crypto_files(self) -> DataFrame:
        return self.read("crypto_files")

    def crypto_lines(self) -> DataFrame:
        return self.read("crypto_lines")

    def store_files(self) -> DataFrame:
        return self.read("store_files")

    def store_lines(self) -> DataFrame:
        return self.read("store_lines")

    def stored_bars(self) -> DataFrame:
        return self.read("stored_bars")

    # The exchanges' calendars: some thousand days per exchange, whatever the data.
    def trading_days(self) -> DataFrame:
        return self.read("trading_days")
