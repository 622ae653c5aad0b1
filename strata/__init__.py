"""strata: a metadata-driven bronze/silver/gold loading engine on Spark.

Bronze ingestion streams landing files and topic messages into raw tables.
Silver loads read a data contract, scan bronze rows above a stored high-water
mark, cast, deduplicate, clean and upsert them by key, then advance the mark.
Gold and operations reports are plain DataFrame plans over those tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
