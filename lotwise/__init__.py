"""lotwise: perishable retail inventory analytics on Apache Spark.

Stock held in dated lots, weighted average costing and repricing,
first-expired-first-out (FEFO) sales allocation, expiry alerts, clearance
bundles, purchase intake, fixed-width feed processing and barcode scan
cleaning, written as DataFrame and Structured Streaming jobs.

Operators are pure functions from DataFrames to DataFrames: they never
collect rows to the driver, never read the clock (the business date is the
``as_of`` argument) and use exact decimal arithmetic for money.
"""

__version__ = "0.1.0"
