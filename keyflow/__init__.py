"""keyflow: keyed event-stream analytics on Apache Spark.

The package turns topic logs (key/value records with partition, offset and
record time) into typed tables and derives retail, trading, ticker and text
outputs from them.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so the same code serves batch
replays of a topic and, where Spark allows it, Structured Streaming.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send keyflow's own functions to Python workers by value.

    Grouped-map steps run keyflow functions on executors; pickling them by
    value means executors need no installed copy of the package.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
