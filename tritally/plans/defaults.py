"""Default parameters shared by the built-in jobs."""

COLORS = 4
RUNS = 5

DEPTH = 5
WIDTH = 1024

# Inclusive item bounds for the range-filtered frequency jobs.
RANGE_MIN = 10
RANGE_MAX = 100_000_000

# An in-order archive replay is split into this many batches, with a restart between them.
DELIVERIES = 2
