"""firmpulse: account-level product-usage analytics on Spark.

From three raw operational tables (users, firms and query events), plus the
seat roster and the contract book where available, the library checks data
quality, standardises the inputs and builds the usage marts a B2B product team
reads: a dense user-by-month engagement panel with frequency and volume tiers,
power users, a per-firm usage summary with a latest-complete-month snapshot,
and signup-cohort retention. Every operator is a lazy function from DataFrames
to a DataFrame built on Spark's built-in functions.
"""

__version__ = "0.1.0"
