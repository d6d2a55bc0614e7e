"""Readers of the feed formats.

Delimited text and Parquet use Spark's own scans.  Formats Spark has no reader for
(whole-document JSON in column orientation, HTML tables, XLSX workbooks, pickled data
frames) are read as ``binaryFile`` rows and decoded on the executors, each file whole
inside one task, into text columns that Spark then casts to the declared schema.
"""
from starforge.sources.feeds import FeedSet, feed_path, read_feed

__all__ = ["FeedSet", "feed_path", "read_feed"
           ]
