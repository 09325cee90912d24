"""Spark ML models of the chain: hourly store revenue, loyalty propensity, store segments."""
