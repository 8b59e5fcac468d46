"""tidewatch: cross-source AI trend analytics on Spark.

Posts, code repositories and coin quotes land as raw API pages. tidewatch parses
them, flags AI-related records, scores post sentiment, upserts dated snapshots,
runs data-quality suites and reports cross-source correlations, trends and
pipeline health. Every job is a DataFrame transformation on Spark's public API.
"""

__version__ = "0.1.0"
