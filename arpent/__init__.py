"""Arpent: audit, repair, join, dissolve, load and tile vector map layers with Spark DataFrames."""

__version__ = "0.1.0"
