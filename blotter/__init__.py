"""blotter: a Spark-native crime-report warehouse.

Turns the all-text incident extracts and the reporting-district file into a
clean star schema (one fact table, seven dimensions), shapes a reporting model
on top of it, and answers dashboard questions with measures written as native
Spark expressions.

Layout:

* ``blotter.sources``   -- reading raw extracts, writing and reading builds
* ``blotter.functions`` -- Column expressions (parsing, text, classifiers, labels)
* ``blotter.operators`` -- DataFrame operators (cleaning, joins, dimensions,
  integrity checks, measures, rankings)
* ``blotter.plans``     -- the composed jobs: star build, model, weekly refresh
  and the report queries
* ``blotter.streaming`` -- the streaming refresh of the fact
"""

__version__ = "0.1.0"
