"""Audit failed parcel deliveries on Spark.

A courier marks a delivery attempt as failed; this package decides whether that was a
*fake fail*, reports on it, and draws risk-weighted samples for human audit.
"""

__version__ = "0.1.0"
