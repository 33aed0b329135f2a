"""Capacity forecasting for access network links, built on PySpark.

``plans`` and ``streaming`` contain the runnable jobs and reports. They are composed
from ``sources``, ``operators``, ``functions`` and ``sinks``, which take and return DataFrames
and columns.
"""

from linkcast.links import LINK, Link
from linkcast.operators.rollup import usable_readings

__all__ = ["LINK", "Link", "usable_readings"]
