"""Default dates for jobs called from Python, based on the example site's data for January to April 2024.

Scheduled runs pass their own dates. The CLI never uses these defaults: its date and time arguments are
either required or default to the current time or no cutoff.
"""

from touchpath.functions.times import utc
from touchpath.sources.export import ShardDay

RETENTION_START = utc(2024, 2, 1)
CUTOFF = utc(2024, 4, 1)
CUTOFFS = (utc(2024, 3, 1), CUTOFF)
BACKFILL_FROM = ShardDay("20240318")
BACKFILL_TO = ShardDay("20240331")
RUN_TIME = utc(2024, 5, 6)
