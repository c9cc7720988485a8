"""End-to-end jobs: each reads the tables under a data folder and returns a result DataFrame.

Every job has the signature `(spark, data_dir)`. Jobs that must write (conformed tables,
reports, logs, stream sinks) write under the session's shared work folder
(`spark.checkpoint.dir`) and return the written table read back, which also cuts lineage.
"""
