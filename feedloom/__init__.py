"""feedloom: incremental loading and reshaping of paged survey feeds on Spark.

The package turns landed pages of two paged JSON feeds (a numbered feed whose
page bodies are JSON text, and an offset feed whose pages arrive as nested
typed rows) into the tables a feedback team loads: one rating row per
completed response, a negative-rating report, and one answer fact per
response x question x chosen option.  It also resolves and stores files
listed in a file-store manifest.

Layout:

* ``functions``  -- ``Column`` helpers (ticket splits, feed clock, flags).
* ``sources``    -- readers of landed tables and page parsers.
* ``operators``  -- reusable ``DataFrame -> DataFrame`` steps (latest copy,
  nested explodes, width checks, cursors, paging checks).
* ``plans``      -- the jobs themselves, each usable on DataFrames or, via a
  ``(spark, folder)`` function, on a folder of landed tables.
* ``sinks``      -- create/append targets, reject and quarantine tables.
* ``streaming``  -- Structured Streaming forms of the loads.
"""

__all__ = ["session"]
