"""Market constants and job defaults."""

from __future__ import annotations

# The five mainland and Tasmanian regions of the market, as written in the data.
TARGET_REGIONS: tuple[str, ...] = ("NSW1", "QLD1", "VIC1", "SA1", "TAS1")

# Default export window: interval ends in (start, end].
DEFAULT_START = "2025-01-01 00:00:00"
DEFAULT_END = "2025-01-07 00:00:00"

# Default window of the hourly network energy rollups.
ROLLUP_START = "2024-01-01 00:00:00"
ROLLUP_END = "2024-01-02 00:00:00"

# Length of one dispatch interval, in minutes; a stamp marks its interval's end.
INTERVAL_MINUTES = 5

# Market price floor and cap in $/MWh, the limits dispatch prices are held to.
MARKET_PRICE_FLOOR = -1000.0
MARKET_PRICE_CAP = 17500.0

# Price at or above which an interval counts as a spike, in $/MWh.
SPIKE_THRESHOLD = 300.0

# Largest row count a lookup table may have to be broadcast to every task.
MAX_BROADCAST_ROWS = 200_000

# Number of salt buckets used to spread one hot key over several tasks when a
# lookup table is too large to broadcast.
JOIN_SALTS = 32
