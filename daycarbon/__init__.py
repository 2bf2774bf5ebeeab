"""daycarbon: daily energy use and emissions per area, built on Spark DataFrames."""

__version__ = "0.1.0"
