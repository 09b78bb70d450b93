"""ebbflow: mobility and disaster-resilience analysis on Spark.

Raw device location pings become five-minute fixes, night-time home cells,
per-neighbourhood resident curves and their resilience measures, frequently
visited places, and an evacuation flow network; census and aid data put them
in context.  Every step is a DataFrame operator; jobs in :mod:`ebbflow.plans`
chain them from the input tables.
"""

import sys as _sys


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python workers need not have it installed."""
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(_sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_with_tasks()
