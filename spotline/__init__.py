"""spotline: Spark jobs for a partner's TV advertising impression feed.

The library loads partner CSV deliveries, keeps fact tables current by
replacing the dates each delivery covers, records the file and run every row
came from, maintains daily totals by line item, market and network, logs rows
that lack a line item ID, reconciles delivery against bookings, and profiles
the feed for data-quality problems.  Everything runs as DataFrame / Spark SQL /
Structured Streaming plans.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
