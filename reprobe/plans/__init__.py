"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries only wire tables to the operators and jobs, which implement and document the logic.
"""
