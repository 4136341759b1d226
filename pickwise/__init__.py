"""pickwise: batch product recommendations on Spark.

The library turns a matrix-factorisation model into ranked item lists for
every user, filters them through allow and deny lists, translates model ids
to external keys and publishes one packed string per user to a keyed cell
table.  Every step is a function from DataFrames to DataFrames, so the whole
job is one lazy Spark plan that Catalyst optimises and AQE re-plans at run
time.

Sub-packages:

* ``functions``  -- column expressions (item keys, id parsing, vector checks)
* ``sources``    -- readers for list files, cell tables and saved models
* ``operators``  -- list, lookup, top-k, recommendation and rating operators
* ``plans``      -- whole jobs: batch scoring, publishing, incremental runs
* ``streaming``  -- the continuously updated variant fed by lookup cells
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
