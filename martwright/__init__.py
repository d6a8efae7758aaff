"""Build, check, maintain and analyse a star-schema sales mart on Apache Spark."""

__version__ = "0.1.0"
