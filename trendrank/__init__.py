"""trendrank: Spark jobs for weekly trending-video CSV exports.

The package normalizes publish times in raw export lines, ranks channels and
publish dates, parses lines into typed trending records with a quarantine for
bad lines, derives per-video and per-channel statistics, merges exports into
a snapshot table, and runs the same work as restartable streams.

Layout:

* ``functions``  -- column expressions for the CSV dialect and record typing
* ``sources``    -- readers for the stored tables and raw text files
* ``operators``  -- reusable DataFrame steps (headers, ranking, ordering, sinks, merges)
* ``plans``      -- the batch jobs, each a function from DataFrames to a DataFrame
* ``streaming``  -- Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
