"""Treatment retention and dropout-risk analytics for tuberculosis programmes, on Apache Spark."""

__version__ = "0.1.0"
