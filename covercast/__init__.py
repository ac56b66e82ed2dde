"""covercast: store-by-day demand forecasting as Spark DataFrame and MLlib jobs.

The library turns a restaurant chain's visit history, bookings from two
channels, store attributes and a holiday calendar into store-by-day feature
tables, fits tree and nearest-neighbour regressors on them, and combines the
resulting forecasts.

Layout:

* ``sources``   - typed readers for the eight inputs, ingest with quarantine,
                  headered-text sinks and their read-back.
* ``functions`` - column expressions (calendar parts, ids, lead time, target
                  transforms, forecast blends).
* ``operators`` - DataFrame-to-DataFrame building blocks (visit statistics,
                  reservation roll-ups, label codes, profiles, feature
                  assembly, models, exact and approximate k-NN).
* ``plans``     - end-to-end jobs, each a function of ``(spark, root)`` where
                  ``root`` is the folder holding the input tables.
* ``streaming`` - incremental roll-ups maintained by Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
