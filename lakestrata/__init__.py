"""lakestrata: load, profile and maintain bronze, silver and gold data-lake tables on Spark.

Every job is written on the public DataFrame, Spark SQL and Structured Streaming APIs, so
Catalyst plans it and executors do the work; no data row passes through the Spark driver.
"""

__version__ = "0.1.0"
