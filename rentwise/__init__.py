"""rentwise: Spark jobs and reports for a film-rental business.

The package turns the raw tables of a rental shop (catalog, copies, renters,
rental change extract, payments) and the raw responses of a daily
out-of-stock feed into clean tables, reports and exports.  Every job is a
plain DataFrame program that Spark plans and distributes:

* ``functions``  -- column expressions: names, durations, labels, JSON.
* ``operators``  -- reusable relational steps: latest-version merge, top-k
  with ties, size-checked broadcast.
* ``sources``    -- table loading, CSV export, JDBC snapshots, feed fetch.
* ``plans``      -- the reports and building-block queries.
* ``streaming``  -- continuously maintained tables (rental upserts, feed).
"""

__version__ = "0.1.0"
