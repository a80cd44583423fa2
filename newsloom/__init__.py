"""Topic labelling, trend reporting and basket analysis as PySpark jobs."""

__version__ = "0.1.0"
