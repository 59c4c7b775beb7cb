"""stockpilot: demand and supply planning as Spark DataFrame jobs.

The library turns raw regional sales feeds into one audited fact table, reports
on it, forecasts demand for every series in parallel and converts positions and
forecasts into a replenishment plan. Operators take and return DataFrames or
Columns; jobs that store tables, checkpoint or fit a model run Spark work when called.
"""

import sys

from pyspark import cloudpickle

# The few functions that run as Python inside tasks (workbook parsing, per-series
# model fits) travel with the job, pickled by value, so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["config", "functions", "operators", "sources", "plans", "streaming"]
