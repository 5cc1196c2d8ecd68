"""kestrel: ratings, trip-graph, match and review-repair analytics as Spark jobs.

Every operator is a lazy function from DataFrames to a DataFrame, built from Spark's
own expressions so that Catalyst can prune columns, push filters into the scans and
plan partial aggregation. Named jobs in :mod:`kestrel.plans` read a folder of tables
and compose those operators; :mod:`kestrel.streaming` holds their incremental forms.
"""

__version__ = "0.1.0"
