"""ledgerflow: warehouse loading and purchase analytics on Spark DataFrames.

Modules:
    sources    read and write tables (Parquet, CSV, JDBC, staged extracts)
    functions  column expressions shared by many jobs
    operators  DataFrame -> DataFrame building blocks
    plans      jobs that read a folder of tables and return a DataFrame
    streaming  Structured Streaming versions of the loads and reports
"""

__version__ = "0.1.0"
