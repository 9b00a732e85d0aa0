"""Click prediction, top-k recommendation and ranking analytics on Spark DataFrames."""

__version__ = "0.1.0"
