"""Fixed facts about the two providers and the launchers' defaults.

Keeping every layout assumption here means one real provider file can correct
it in one place.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

STOOQ = "stooq"
YAHOO = "yahoo"
PROVIDERS = (STOOQ, YAHOO)


@dataclass(frozen=True)
class Layout:
    """How one provider writes a history file, and how barlake saves it."""

    provider: str
    header: str                 # the exact first line of a good file
    value_columns: tuple        # parsed columns after the date, in file order
    end_included: bool          # whether the run's range_end is part of the range
    store_folder: str           # folder of the saved per-ticker histories
    saved_suffix: str           # flat file name the report gives a saved ticker
    uses_aliases: bool          # whether tickers resolve through the alias table

    @property
    def n_fields(self) -> int:
        return 1 + len(self.value_columns)


# Header lines and column order as each provider writes them; folder names
# and flat file-name suffixes of the saved per-ticker histories.
STOOQ_LAYOUT = Layout(
    provider=STOOQ,
    header="Date,Open,High,Low,Close,Volume",
    value_columns=("open", "high", "low", "close", "volume"),
    end_included=True,
    store_folder="historical",
    saved_suffix="_historical.csv",
    uses_aliases=True,
)
YAHOO_LAYOUT = Layout(
    provider=YAHOO,
    header="Date,Open,High,Low,Close,Adj Close,Volume",
    value_columns=("open", "high", "low", "close", "adj_close", "volume"),
    end_included=False,
    store_folder="historico",
    saved_suffix="_historico.csv",
    uses_aliases=False,
)
LAYOUTS = {STOOQ: STOOQ_LAYOUT, YAHOO: YAHOO_LAYOUT}

# Columns of a saved ticker history file, in order, and its header names.
SAVED_COLUMNS = ("date", "open", "high", "low", "close", "volume")
SAVED_HEADER = ("Date", "Open", "High", "Low", "Close", "Volume")

# The launchers' defaults: first day of history and the default watchlists.
DEFAULT_START = date(2021, 1, 1)
STOOQ_DEFAULT_WATCHLIST = ("VOO", "QQQ", "SCHD")
YAHOO_DEFAULT_WATCHLIST = ("^GSPC", "QQQ", "SCHD")

# Outcome labels of a landed file and of a requested ticker.
OK, EMPTY, ERROR = "ok", "empty", "error"

# Trading days in a year, used to annualise daily volatility.
TRADING_DAYS = 252
