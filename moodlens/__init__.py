"""moodlens: short-text polarity labelling as Spark DataFrame jobs.

The package cleans and tokenizes posts, trains and versions two-class
multinomial Naive Bayes models as ordinary tables, scores JSON message topics
in batch and with Structured Streaming, and summarises the outputs of
pretrained classifiers and language models.

Layout:

* ``functions``  Column -> Column building blocks (cleaning, tokens, labels, JSON).
* ``operators``  DataFrame -> DataFrame operators (model fitting, scoring,
  metrics, sampling, message handling, prompting).
* ``sources``    table readers, schemas, sinks and the model store.
* ``streaming``  Structured Streaming jobs over message topics.
* ``plans``      end-to-end jobs of the form ``job(spark, root) -> DataFrame``
  that read the standard tables under ``root``.
"""

__version__ = "0.1.0"
