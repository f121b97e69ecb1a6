"""Registry cleaning and company-name matching on Apache Spark."""

__version__ = "0.1.0"
