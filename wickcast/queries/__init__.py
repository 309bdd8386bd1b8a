"""Predefined reports and jobs over a directory of input tables. Each takes
``(spark, data_dir)`` and returns a DataFrame.

Queries that write results accept an ``output`` directory; by default they use a new path in the
shared directory and log it. Queries that compare classifiers accept their hyperparameters as
``specs``. Most modules have a matching ``*_sql`` module with reference DuckDB SQL for the tests.
"""

from datetime import UTC, datetime

# As-of timestamp for querying the feed, in epoch seconds. Jobs take it as an argument.
AS_OF = int(datetime(2024, 12, 31, 22, 7, 30, tzinfo=UTC).timestamp())
# Default symbol for single-series queries.
SYMBOL = "GUPEBAXQD"
