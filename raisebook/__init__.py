"""Raisebook: analytics on private offering notices (SEC Form D), built on Spark."""

__version__ = "0.1.0"
