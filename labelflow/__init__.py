"""labelflow: grade classification, message triage and topic analytics on Spark.

Subpackages:

- ``sources``: readers and writers (CSV, text corpora, JDBC, message streams, JSON sinks).
- ``functions``: Column-expression helpers shared by batch and streaming code.
- ``operators``: DataFrame -> DataFrame building blocks (encoding, splits, linear models,
  evaluation, corpus preparation, topic metrics).
- ``plans``: end-to-end jobs that read tables from a folder and return result DataFrames.
- ``streaming``: the micro-batch triage job.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need not have it installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
