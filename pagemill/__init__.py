"""pagemill: Spark jobs that turn stored web pages and raw feeds into clean tables.

The library covers four workloads:

* crawl bookkeeping over stored pages: link extraction, de-duplicated URL
  queues, article and topic content tables kept up to date in batch or with
  Structured Streaming;
* a ridership report over raw CSV lines (yearly totals, peak and trough months);
* a store registry warehouse (raw, fact and mart layers with quality checks);
* a per-minute weather series parsed from stored JSON API responses.

Every operator takes and returns DataFrames; the only Python that runs on
executors is the HTML parsing helper in ``pagemill.operators.html``.
"""

__version__ = "0.1.0"
