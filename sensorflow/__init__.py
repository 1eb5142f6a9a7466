"""sensorflow: sensor telemetry analytics on Apache Spark.

Readings and broker notifications go in as DataFrames (batch or streaming);
typed, timestamped readings and per-device or fleet-wide aggregates over
sliding, tumbling and session windows come out.  Everything is a plain
function from DataFrame to DataFrame so it composes with ``df.transform``.

Sub-packages:

* ``sources``   -- readers for the landed tables and streams, with declared schemas
* ``functions`` -- column expressions: event time, notification envelopes, text, parsing
* ``operators`` -- windows, sessions, ordered scans, aggregates, dedupe, sketches, UDF wrappers
* ``streaming`` -- Structured Streaming jobs: replay, sinks, late data, per-device state
* ``plans``     -- the named jobs, each a function of (spark, tables_dir)
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions and state processors defined in this package travel to the
# Python workers by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
