"""Change-data-capture medallion engine on Spark.

Database change events (a JSON envelope per row change, as a log-based capture
connector publishes them to a broker) are refined into Bronze (raw records),
Silver (typed rows) and Gold (a small star schema) tables, and queried for
current state, history, point-in-time views and feed-quality reports.

Everything is expressed with Spark DataFrames so that the same functions run in
batch jobs, in replays of the Bronze table and inside Structured Streaming
micro-batches.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
