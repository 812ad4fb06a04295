"""Compare public charging supply with plug-in vehicle demand by region and month, using Apache Spark."""

__version__ = "0.1.0"
