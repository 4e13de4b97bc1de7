"""PySpark n-gram analytics and next-word prediction with deleted (held-out) estimation.

Subpackages: ``functions`` (column expressions), ``sources`` (table scans,
stage files, sinks), ``operators`` (DataFrame transformations), ``plans``
(jobs over a folder of tables) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
