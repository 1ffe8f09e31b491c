"""Spark jobs for building and checking German instruction and question-answer datasets.

Subpackages:

* ``functions`` – column expressions (Unicode-exact strip, control-character removal,
  Markdown and rich-text cleaning, HTML rendering, tokeniser pieces).
* ``sources`` / ``sinks`` – readers and writers for file listings, JSON lines, e-book
  archives, spreadsheets and text exports.
* ``operators`` – DataFrame-to-DataFrame steps (records, curation, answers, windows,
  metadata, dataset hygiene, domain tokens, BPE training and checks).
* ``streaming`` – Structured Streaming variants of the append jobs.
* ``plans`` – the named queries: each reads the raw tables of one folder and returns
  the result DataFrame.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need no installed copy.

    On a cluster the package can also be shipped with ``--py-files``; by-value pickling
    makes the Arrow UDFs work either way.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
