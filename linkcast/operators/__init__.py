"""DataFrame transformations that process all series at once.

They operate on three data layouts. ``keys`` is any list of columns that identifies a series.

* **Readings**: one row per poll, with ``day``, ``traffic`` and ``capacity``. These can be heavily
  skewed towards one link, so they are pre-aggregated, range-partitioned or salted rather than
  collected into one group per series.
* **Daily rows**: one row per series and day, so the date range bounds the rows per series.
* **Packed series**: one row per series, with the arrays ``days`` and ``values`` in time order.
  Transformations on these add or replace columns and need no shuffle.
"""
