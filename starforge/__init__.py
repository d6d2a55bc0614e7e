"""starforge: a Spark library that turns raw retail feeds into a star-schema warehouse.

The package is a set of plain functions:

* ``starforge.functions``  -- Column -> Column cleansing expressions (names, streets,
  countries, phones, prices, units, ids, dates, week numbers).
* ``starforge.operators``  -- DataFrame -> DataFrame building blocks (projections,
  order-aware deduplication, key repair, dense row positions, joins, set operations).
* ``starforge.sources``    -- readers for the feed formats (CSV, TSV, Parquet, JSON
  documents, HTML tables, XLSX workbooks, pickled frames) and mixed-format shard lists.
* ``starforge.sinks``      -- Parquet, Spark catalog and JDBC publication.
* ``starforge.plans``      -- the table builders (six dimensions and the transaction
  fact), data-quality audits and reports, each runnable from a feed directory.
* ``starforge.streaming``  -- Structured Streaming versions of the header, fact and
  order dimension jobs and the streaming load reports.
"""

__version__ = "0.1.0"
