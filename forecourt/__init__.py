"""PySpark pipelines that load a flat car-sales feed into an audited warehouse and report on it."""

__version__ = "0.1.0"
