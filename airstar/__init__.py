"""Weather and air-quality feeds as an incrementally maintained star schema, on PySpark."""

__version__ = "0.1.0"
