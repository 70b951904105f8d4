"""postlake: Spark-native curation and analysis of social-post feeds.

The library captures a feed of JSON posts by keyword, area and language,
lands the raw messages, curates new raw files incrementally into
partitioned Parquet tables registered in the SQL catalog, and answers
ranking and grouping questions about authors and locations.  Everything is
expressed with DataFrames, Spark SQL and Structured Streaming so that the
same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
