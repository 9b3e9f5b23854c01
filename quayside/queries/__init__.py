"""Entry points for the jobs and reports, each a function of ``(spark, folder)``.

``folder`` contains the shop's raw tables as Parquet; see ``quayside.sources.inputs``. Queries that
write tables use a new warehouse under ``spark.checkpoint.dir``.
"""
