"""ticketflow: rail ticket sales analytics on Spark.

Reads raw ticket sales (stored tables, CSV upload text or CSV files), cleans them into
one journey table and reports on route demand and revenue, peak travel hours, fares by
ticket type and railcard, punctuality, delay causes and refunds. Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own functions, so it composes
with ``df.transform`` and runs unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
