"""shopledger: Spark jobs for a retailer's customer, order and payment data.

Sales reports, a gap-filled daily series with a 30-day forecast, per-order payment
and shipment reconciliation with data-trust KPIs, integrity checks, batch loading,
customer maintenance from a change feed, streaming variants and CSV export.

Operators in :mod:`shopledger.operators` map DataFrames to DataFrames and stay lazy.
Named queries in :mod:`shopledger.plans` read the tables under a location and call
them.
"""

__all__ = ["schema", "session"]
