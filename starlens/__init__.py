"""starlens: data-quality auditing and star-schema analytics as Spark DataFrame jobs.

The package loads dirty retail source tables into a star schema without losing a row,
answers dashboard and search queries over the star, audits quality with fixed and generic
checks, applies change feeds (batch and streaming), and generates or corrupts test tables
reproducibly. Every operator takes and returns DataFrames so Catalyst plans the work.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
