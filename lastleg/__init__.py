"""Revenue, cancellation and delay analytics for delivery orders, on Apache Spark."""

__version__ = "0.1.0"
