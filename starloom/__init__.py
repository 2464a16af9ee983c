"""starloom: a Spark-native retail ELT engine.

Messy retail deliveries (customers, products, orders) land as batches of CSV
files.  starloom cleans them into partitioned Parquet (Silver), loads them into
catalog tables by column name (Raw), standardises them (staging), builds a
star schema with surrogate keys (Gold) and evaluates declarative quality
checks.  Everything is a composable DataFrame function; the heavy lifting is
left to Catalyst and the Spark executors.
"""

__version__ = "0.1.0"
