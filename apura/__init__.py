"""apura: electoral and territorial analytics on Apache Spark.

Turns official election, campaign-finance, census and boundary files into clean,
traceable tables, and answers analytical questions over them with DataFrame
jobs that scale from a laptop to a cluster.
"""

__version__ = "0.1.0"
