"""Business rules implemented as DataFrame transformations, with no I/O.

No operator forces a broadcast join: Spark broadcasts a side only if it is below the size threshold,
and otherwise shuffles and splits skewed partitions. Window functions run over a series only after it
is deduplicated to one row per day, so a window partition never has more rows than there are days.
"""
