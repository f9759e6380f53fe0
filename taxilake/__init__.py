"""taxilake: a trip-data warehouse on Spark.

Monthly trip files are read, conformed, fingerprinted and loaded incrementally,
staged into typed models, deduplicated into a fact table, joined to lookups and
aggregated into revenue reports, and checked for quality, all as DataFrame
functions that Catalyst plans and the cluster executes.
"""

__version__ = "0.1.0"
