"""Jobs that compose sources and operators into pipelines.

Every job takes a Spark session and the input table directory, and returns its result. Jobs that also write tables or
models accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
