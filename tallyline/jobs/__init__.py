"""Runnable jobs: each takes a SparkSession and the folder of the seller's Parquet tables.

A job reads the tables it needs, runs the plan and returns its result as a DataFrame; jobs
that publish or store data write into a fresh folder under the shared checkpoint folder.
"""
