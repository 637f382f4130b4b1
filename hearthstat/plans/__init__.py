"""Batch jobs that take a SparkSession and an input directory and read, transform and write data."""
