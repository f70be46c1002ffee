"""Spark-native analytics for retail invoice lines.

The package turns a raw till export (one text row per invoice line) into clean,
typed and flagged lines, a star schema, sales and customer metrics, RFM segments,
data-quality audits and published outputs. Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans each query as a whole.
"""

__version__ = "0.1.0"
