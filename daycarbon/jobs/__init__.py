"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

Jobs that publish tables write them under a fresh run folder inside the cluster's shared folder
(`spark.checkpoint.dir`) and return the published table as read back.
"""
