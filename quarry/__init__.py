"""quarry: Spark-native cleaning and analysis of messy delimited exports.

The package turns four kinds of raw input into clean, typed tables and reports:

* monthly public-transfer CSV files (ISO-8859-1, ``;``-separated), totalled by state,
  municipality, month and year;
* daily subscriber exports (28 ``;``-separated fields per line), cleaned into a fixed
  30-field layout, typed, and merged into a current snapshot;
* monthly customer-ticket exports (28 fields separated by ``"``), whose records may be
  broken across lines and are reassembled before cleaning;
* site visit logs, scored for site-to-site Jaccard similarity and recommendations.

Everything is expressed with DataFrame operations and built-in Spark SQL functions so that
Catalyst plans the work and the same code runs on a laptop or a large cluster.

Layout:

``functions``  Column -> Column expressions (accent folding, tax ids, dates, money).
``operators``  DataFrame -> DataFrame building blocks (aggregates, pairs, repair, ranking).
``sources``    Readers and writers for CSV, text and versioned tables.
``plans``      The end-to-end jobs, one function per report or table.
``streaming``  Incremental versions of the jobs over folders where files land.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
