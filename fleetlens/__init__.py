"""Fleet and driver-evaluation analytics on Spark.

Stored tables (``vehicles``, ``drivers``, ``evaluations``) and the batches that change
them (workbook uploads, form submissions, a driver change log) are DataFrames; every
operator is a DataFrame-to-DataFrame function that Spark plans and runs at scale.
"""

__version__ = "0.1.0"
