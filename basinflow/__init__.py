"""Prepare river-basin weather and streamflow data for machine learning on Spark."""

import sys

from pyspark import cloudpickle

from basinflow.settings import BASIN, Rule, Settings, Source

__all__ = ["BASIN", "Rule", "Settings", "Source"]

# Pickle executor-side helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
