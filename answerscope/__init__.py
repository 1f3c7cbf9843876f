"""answerscope: Spark jobs that compare human answers with language-model answers.

The package has four layers:

* ``functions`` - column expressions (text cleaning, JSON payload decoding,
  answer scoring, hashing and time bucketing); they never leave the JVM.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (tokenizing,
  counting, ranking, routing, upserting), shared by batch and streaming jobs.
* ``sources`` - readers and writers at the edges (tables, CSV exports, text
  files, topics, the versioned result table).
* ``plans`` - the named jobs a data team runs; each takes ``(spark, root)``
  where ``root`` is the folder holding the input tables.
* ``streaming`` - Structured Streaming versions of the question-answering
  loop and of the continuously updated reports.
"""

__version__ = "0.1.0"
