"""tallyframe: Spark jobs that turn fetched election-results and assembly documents into tidy tables.

The library is organised by what each layer does:

* ``sources``   - reading the raw tables (fetch log, assembly lists and pages, saved pages,
  staged CSV files, run manifest) and the per-document parsers for XML, HTML and CSV text.
* ``functions`` - column expressions: JSON validity, count parsing, table type, slugs.
* ``operators`` - DataFrame-to-DataFrame building blocks: current documents, territory
  walk, tally flattening, cleaning, joins, assembly records, markup tables, storage.
* ``plans``     - the named jobs, each a function ``(spark, data_dir) -> DataFrame``.
* ``streaming`` - Structured Streaming versions of the document and vote jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
