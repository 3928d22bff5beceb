"""Spark-native loading of delimited batch feeds into an operational data store.

Feeds are described by ``FeedSpec``; ``plans.load.load_feeds`` cleans, checks and merges them
into the Parquet tables of ``sources.store.OdsStore``, logging every rejected record with its
reason, keeping dimension history and appending only unseen facts.
"""

__version__ = "0.1.0"
