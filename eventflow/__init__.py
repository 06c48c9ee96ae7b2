"""Keyed event-stream analytics on Spark.

Plain functions from DataFrames to DataFrames: running aggregates, tumbling-window
statistics, word counts, JSON fault filtering, control-stream joins, timer alerts,
early window results and explicit late-data handling.  Every batch operator is built
from Spark's own DataFrame operators so Catalyst plans it; streaming forms use
Structured Streaming with checkpointed state.

Subpackages:

* ``functions`` -- column expressions (validity rules, tokenizers, JSON fields, times)
* ``operators`` -- batch operators over recorded tables
* ``streaming`` -- Structured Streaming forms of the jobs
* ``sources``   -- table, text, file-stream and broker readers and writers
* ``plans``     -- named jobs that read a folder of tables and return one result
"""

__version__ = "0.1.0"
