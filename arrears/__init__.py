"""Credit-risk analytics for loan-by-month panels, built on Spark DataFrames."""
