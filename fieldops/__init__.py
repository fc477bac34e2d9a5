"""fieldops: Spark jobs for used-tyre collection rounds and deliveries to a plant.

Landed form submissions are cleaned into typed tables, merged into the stored tables by id,
and reported on (indicators, breakdowns, trends, receipts, delivery notes and exports) with
DataFrames, Spark SQL functions and Structured Streaming.
"""

__version__ = "0.1.0"
