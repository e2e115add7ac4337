"""Batch jobs. Each reads tables, applies operators, writes any outputs and returns a DataFrame.

Every job takes a SparkSession and `data_dir`, the directory of the input tables. Jobs that write
also take `output_dir`, which defaults to a new directory under the session's checkpoint directory.
"""
