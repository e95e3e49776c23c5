"""Supply-chain analytics on Spark.

Loads order lines from landed CSV files, JSON message streams and API polls,
cleans them into a typed staging table, maintains a dimensional model of
fourteen dimensions and three facts, checks it with data-quality assertions,
replicates it and reports delivery, revenue, profit and inventory measures.
Every job is a DataFrame transformation planned by Catalyst.
"""

__version__ = "0.1.0"
