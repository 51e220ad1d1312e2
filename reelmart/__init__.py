"""A PySpark dimensional warehouse and analytics library for a catalog of film and TV titles."""

__version__ = "0.1.0"
