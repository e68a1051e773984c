"""Change data capture (CDC) replication of a contract table on Spark.

``functions``  column expressions over messages, records and payloads
``operators``  DataFrame transformations
``sources``    feeds, stored tables and replicas
``jobs``       batch jobs that read, transform and write
``streaming``  Structured Streaming jobs
``models``     forecasting, classification and clustering models trained on the feed
``plans``      named, ready-to-run queries over a directory of tables
``llm``        text corpus preparation for training; optional, and not imported by the other packages
"""

__version__ = "0.2.0"
