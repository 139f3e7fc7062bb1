"""Predefined jobs and reports over a folder of input tables.

Each plan takes a SparkSession and the input folder and returns a DataFrame. Plans that write also take `output`, the
path of the target store, which defaults to a new folder under the cluster's `spark.checkpoint.dir`.
"""
