"""gridmart: PySpark operators and jobs for a star-schema electricity warehouse.

``gridmart.functions`` holds column expressions, ``gridmart.operators`` generic
DataFrame operators, ``gridmart.sources`` readers and writers, ``gridmart.plans``
the electricity preset, queries and jobs, and ``gridmart.streaming`` the
Structured Streaming jobs.
"""

__version__ = "0.3.0"
