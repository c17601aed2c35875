"""Operators for preparing text corpora and embeddings for model training.

Each module holds one operator with a general interface over DataFrames, and a
``<name>_job(spark, root)`` that applies it to the standard tables below
``root`` (``documents``, ``labels``, ``embeddings``). Iterative steps write
checkpoints to ``spark.checkpoint.dir``.
"""
