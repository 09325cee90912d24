"""tillflow: point-of-sale analytics on Spark.

The package turns hourly till exports into a reloadable raw layer (bronze), a clean event
table (silver) with duplicates removed and cancellations applied, quality reports, revenue
marts and Spark ML models. Every step is a DataFrame-to-DataFrame function; only the
modules under ``sources`` and the jobs under ``plans`` touch storage.
"""

__all__ = ["schemas"]
