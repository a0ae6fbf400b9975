"""Average-speed analytics for road speed-camera passages, built on PySpark.

The library turns raw camera reads into per-passage average speeds:
it attaches camera, lane, site, region and vehicle-class attributes,
cleans and deduplicates the reads, orders each plate's passages inside
its load window, looks up the road distance between consecutive cameras
and derives an average speed. Loads are incremental: only windows whose
day has no row in the target yet are processed, all in one Spark plan.

Packages:

* ``sources``   -- declared schemas, table readers and the two sinks
                   (CSV snapshots and the numbered speed target).
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- DataFrame -> DataFrame stages of the transform.
* ``plans``     -- load windows, pending-window detection, the load job.
* ``streaming`` -- the transform kept up to date from arriving files.
* ``jobs``      -- ready-made jobs over a folder of tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
