"""Load, verify, mirror and report on staff and order tables with PySpark."""

__version__ = "0.1.0"
