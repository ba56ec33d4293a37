"""Listing analytics on Spark.

Turns stored marketplace captures (result pages, cards, detail pages and typed
records) into clean, deduplicated tables, price reports, data-quality profiles
and segment models. Every job is a DataFrame plan over tables passed in by
path; only fitted models and small summaries reach the Spark driver.
"""

__all__ = ["schemas", "session"]
