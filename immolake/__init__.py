"""immolake: property-market data jobs on Spark.

Listings scraped from a price-tracking site, their change histories and images,
and published property-sales files are extracted, cleaned, deduplicated and
upserted into raw (bronze) and cleaned (silver) tables, with gold summaries on
top. Every job is a DataFrame plan; Python runs on executors only to read HTML
structure and to move bytes over the network.

Packages:

- ``functions``: column expressions (address split, lenient casts, hashes, URLs).
- ``operators``: DataFrame -> DataFrame building blocks (dedupe, upserts,
  refresh queues, HTML extraction).
- ``sources``: input tables, delimited files, the load-based table store,
  page fetching and downloads.
- ``plans``: the end-to-end jobs, one function per job.
- ``streaming``: incremental versions of the jobs on Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
