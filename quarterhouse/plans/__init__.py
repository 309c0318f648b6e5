"""Ready-to-run queries that take a SparkSession and a data directory and return a DataFrame.

Most also accept a ``warehouse``. They write their tables to it and read documents from its store,
if one exists. Without a warehouse, they read ``stored_documents`` and write to a new scratch
warehouse in the cluster's shared directory.
"""
