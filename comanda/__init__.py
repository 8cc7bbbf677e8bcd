"""Sales, inventory and delivery data of a restaurant chain, processed with Spark."""

__version__ = "0.1.0"
