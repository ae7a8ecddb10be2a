"""Air-quality analytics for sensor networks, as Spark jobs over Parquet."""

__version__ = "0.1.0"
