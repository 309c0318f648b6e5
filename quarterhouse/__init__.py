"""Keep company financial statements current and queryable with Spark.

Public web pages list the reporting periods a company has published. A paid API with a small
monthly call quota serves the statements as JSON. This package scrapes the pages, identifies
stale tickers, upserts the API responses into a document store and flattens them into tables.
"""

__version__ = "0.1.0"
