"""lexnest: turn relational bulk dumps of a case-law database into nested, ML-ready case records.

The package is a set of DataFrame operators (``functions``, ``operators``), readers and writers
(``sources``, ``sinks``), case-law recipes built from them (``plans``) and Structured Streaming
jobs (``streaming``).  Every operator takes and returns Spark DataFrames; nothing collects data
to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "sinks", "streaming"]
