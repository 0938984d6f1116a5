"""Network traffic anomaly analytics on Spark.

The library turns captured traffic into packet tables, scores every packet
with a stored Isolation Forest, names the likely attack with ordered rules and
serves the dashboard reports (alerts, threat levels, top talkers, timelines,
distributions) as lazy DataFrames. The same transforms run in batch and in
Structured Streaming.

Subpackages:

* ``functions``  column expressions: parsing, rules, formatting, byte access
* ``sources``    readers and writers: packet logs, capture files, model store
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs that take a data folder and return a DataFrame
* ``streaming``  the streaming variants of capture, scoring and reports
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
