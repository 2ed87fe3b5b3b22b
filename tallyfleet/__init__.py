"""Host and application telemetry on Spark: collection, routing, charts, catalogues and fleet reports."""

__version__ = "0.1.0"
