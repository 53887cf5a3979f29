"""vaultline: a historised payment warehouse on Spark.

Subpackages:

``functions``  key, hash and billing-period expressions
``sources``    declared input schemas and Parquet warehouse storage
``operators``  DataFrame operators: year slices, hashed batches, hubs, links, satellites, mart
``plans``      pipelines: yearly and backfill loads, master data, mart publishing, concurrent layers
``streaming``  the late-feed stream and idempotent bucketed merges
``jobs``       ready-made jobs ``(spark, base_dir) -> DataFrame`` with the DuckDB SQL that checks them
"""
