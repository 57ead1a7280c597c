"""dataward: cleaning, governing and recovering tabular data with Spark.

The package is organised by what a data team does with it:

- ``sources``    reading declared tables, landing raw feeds, versioned tables and logs
- ``functions``  Column expressions (cleansing rules, formatting, digests)
- ``operators``  DataFrame-to-DataFrame building blocks (deduplication, upserts,
                 constraints, quality profiles, governance, recovery, reports, layout)
- ``plans``      the named jobs, each a function of ``(spark, data_dir)``
- ``streaming``  Structured Streaming versions of the recurring batch jobs
"""

__version__ = "0.1.0"
