"""Job entry points. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write tables also take an `output_dir`. If it is omitted, they use a scratch directory on
shared storage that lasts for the lifetime of the application.
"""
