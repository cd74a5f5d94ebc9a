"""barwright: Spark-native preparation and auditing of daily market data.

The package turns symbol listings, a provider's daily bars, stored per-symbol
price files and raw crypto exchange dumps into a validated universe, cleaned
canonical bars, enriched and unified series, and per-series quality reviews.

Layout
------
functions/  column expressions (symbol cleaning, date and number parsing, ...)
sources/    readers for the input tables and writers for the outputs
operators/  DataFrame -> DataFrame building blocks
plans/      end-to-end jobs that read a table folder and return a DataFrame
streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
