"""Company-announcement events on Spark: daily ingest, results, exports and analyses."""

__version__ = "0.1.0"
