"""touchcredit: customer-journey analytics and multi-touch attribution on Spark.

Raw web-analytics hits become sessions, sessions become one ordered channel
journey per user, and conversion credit is divided among channels by rule
models (first click, last click, linear, time decay, position based), a
Markov removal-effect model, Shapley values and a learned sequence model.
Every step is a DataFrame-to-DataFrame function, so the work is planned by
Catalyst and runs wherever the Spark session runs.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Python workers may not share the driver's import path (a cluster without
    the package installed, or a worker started in another folder). Pickling this
    package by value sends the code a pandas function needs along with its task."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    import sys

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
