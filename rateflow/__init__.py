"""rateflow: rating analytics and rating prediction as Spark DataFrame jobs.

The package loads rating facts and a movie catalogue (from Parquet tables or from
the raw ``::``-delimited lines of archive drops), profiles them, makes reproducible
stratified holdouts, fits additive mean / item / user effect predictors with
shrinkage, tunes the shrinkage penalty and scores every model by RMSE.

Layout:

* ``rateflow.functions`` - column expressions (grading, UTC year, hashing, RMSE).
* ``rateflow.sources``   - table readers with declared schemas, line parsers,
  the zip-archive reader and the table sink.
* ``rateflow.operators`` - DataFrame-in, DataFrame-out building blocks
  (split, joins, ranking, effect models, tuning, profiles, genres, ...).
* ``rateflow.plans``     - whole jobs and one ``(spark, folder)`` function per report.
* ``rateflow.streaming`` - Structured Streaming versions of the running tables.
"""

__version__ = "0.1.0"
