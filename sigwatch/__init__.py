"""sigwatch: monitoring of problem signals about a bank's clients, on Spark.

Signals (lawsuits, bankruptcy, falling revenue, locked accounts, ...) are
routed to automatic approval or to employee review, travel through two
message topics, and are loaded into an append-only archive and two SQL
tables.  Every step is a DataFrame transformation, so one body serves
bounded batch runs and checkpointed Structured Streaming queries.

Subpackages:

* ``functions``  column expressions: time conversion, payload text, codecs
* ``operators``  DataFrame -> DataFrame steps: routing, approval, decoding,
                 contracts, identity ids, analytics, sketches
* ``sources``    readers and writers for tables, topics and stores
* ``streaming``  the long-running load, review and counting jobs
* ``plans``      named jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"
