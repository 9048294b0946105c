"""leadsift: compound-activity screening and ranking as Spark DataFrame jobs.

Every operator takes and returns DataFrames; the core work runs on Spark
(joins, grouping, windows, Structured Streaming, Spark ML). Sub-packages:

* ``sources``    readers for the activity, molecule, library, docking and
                 structure tables and for line-oriented text formats
* ``functions``  column expressions: number parsing, potency, labels, text
* ``operators``  reusable DataFrame operators: keep-best dedup, distributed
                 rank, statistics, metrics, splits, graph hashing,
                 similarity joins, geometry
* ``plans``      the end-to-end jobs built from the operators
* ``streaming``  incremental jobs over newly arrived files
"""

__version__ = "0.1.0"
