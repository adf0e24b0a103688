"""tarmac: flight-punctuality analytics on Apache Spark.

Loads flight-status feed pages into a deduplicated flights table, and computes on-time
rates, delays, composite airline scores and rankings, route and hourly congestion reports
for a hub airport over trailing windows, as DataFrame jobs.
"""

__version__ = "0.1.0"
