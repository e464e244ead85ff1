"""turfstat: landed football-statistics documents to clean analytics tables.

Spark jobs that turn crawled stat-site HTML pages, fantasy-game JSON
payloads and expected-goals feed batches into typed, de-duplicated datasets,
reconcile player names across the sources and publish full or incremental
refreshes.  Sub-packages:

* ``sources``   -- reading the crawl tables, JSON collections, HTML tables
* ``functions`` -- column expressions (names, cells, numbers)
* ``operators`` -- reusable DataFrame operators (header repair, first row per
  key, lookups, name matching, connected components)
* ``plans``     -- the datasets and reports built from those operators
* ``sinks``     -- table publication with manifests
* ``streaming`` -- Structured Streaming versions of the ingest jobs
"""

__all__ = ["session"]
