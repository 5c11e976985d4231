"""thermofeed: Spark jobs for a temperature-sensing and document-feed ETL.

The package turns raw sensor readings, CSV export files and fetched JSON / XML
documents into clean, typed tables, and maintains history and incremental
targets from them. Everything is expressed with Spark DataFrames so that the
same code runs on a laptop and on a large cluster.

Subpackages
-----------
sources    reading tables, CSV export bodies and document columns; CSV output
functions  column expressions (date parsing, CSV field formatting, numbers)
operators  DataFrame -> DataFrame building blocks (filters, quantiles, top-k,
           deduplication, sampling, size-checked joins)
plans      the jobs: reading transform and loads, feed flattening, export
           ingestion, analytics and models
streaming  Structured Streaming versions of the jobs that consume data as it lands
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Functions run inside ``mapInPandas`` and streaming ``foreachBatch`` then
    work on executors where the package is not installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
