"""Named queries over a plant's data directory. Each is a function of ``(spark, data_dir)``.

A plan binds one library job to its input tables and parameters. Any output the job writes goes to
a new directory under ``spark.checkpoint.dir``.
"""
