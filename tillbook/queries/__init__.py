"""Named queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries that publish tables also accept an `output` folder, which defaults to a new folder in the workspace.
"""
