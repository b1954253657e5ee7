"""barlake: set-based Spark jobs over a landing lake of daily price history.

Providers (Stooq, Yahoo) answer a run's watchlist with one CSV file per symbol.
The files are landed line by line in the lake; barlake judges every file,
parses its bars, selects and bounds what each run asked for, adjusts prices,
writes one chronologically ordered CSV folder per ticker, keeps a merged
one-bar-per-date store, and derives quality checks and price analytics from it.
Every job is a lazy DataFrame plan; nothing is looped over on the driver.
"""

from barlake.sources.lake import Lake, read_lake

__all__ = ["Lake", "read_lake"]
