"""vintner: a Spark warehouse for monthly statistical series whose published values get revised.

It keeps every landed version of every value, loads a star schema incrementally, logs revisions,
runs data-quality checks and publishes reports and exports. Everything is expressed as DataFrame
transformations so that Catalyst plans the work and it scales with the data.

Layout:

- ``sources``    readers for the stored tables and the saved publisher responses
- ``functions``  column expressions (change hash, month arithmetic, rounding, key text)
- ``operators``  generic DataFrame operators (versions, dimensions, merges, series windows, checks)
- ``plans``      the warehouse jobs composed from operators (rebuild, load, reports, checks, publish)
- ``streaming``  the same loads driven by Structured Streaming
- ``jobs``       one function per named job, taking ``(spark, folder)`` with the documented defaults
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
