"""ebbflow: data-lake ingestion and change-data-capture on Spark.

The library reads date-partitioned JSON Lines change feeds in batch or as a
stream, pins and reuses their schemas, stamps rows with lineage, and maintains
full tables, current-state (type 1) tables and type 2 histories keyed by a
business key and ordered by a sequence column.  Everything is expressed with
the DataFrame, SQL and Structured Streaming APIs so that Catalyst plans it.
"""

__version__ = "0.1.0"
