"""squall: severe-weather event mining on Spark.

DataFrame-in, DataFrame-out jobs over landed storm-event detail files:
ingest and cleaning, profiling, density estimation, episode pattern
mining, spatial zoning, outlier detection, damage-tier classification and
its evaluation, and autoencoder embeddings.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
