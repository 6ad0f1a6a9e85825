"""deedlink: link property sales to energy certificates on Spark.

Stages raw sales and certificate archives, matches them on a normalized
address key, reports match quality, and publishes an enriched sales table to
files or a warehouse, in full rebuilds, monthly appends or streamed updates.
"""

__version__ = "0.1.0"
