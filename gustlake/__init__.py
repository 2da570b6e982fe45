"""A Spark data lake that derives per-city solar and wind potential from raw weather feeds."""

__version__ = "0.1.0"
