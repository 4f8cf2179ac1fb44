"""drivescore: per-driver risk scoring over vehicle GPS telemetry, built on Spark.

The package turns raw GPS fixes into per-driver features (position, altitude and
speed statistics, distance travelled, driving time, phone use), scales them,
transforms the risk label, and fits, tunes and applies gradient-boosted
regression trees.  Every step is a DataFrame job: the heavy lifting is scans,
hash aggregates, shuffles and windows that Spark distributes.

Modules:

* ``sources``    reading fix tables, raw CSV upload lines and model presets;
                 writing tables and the submission CSV.
* ``functions``  column expressions: calendar keys, great-circle distance, gaps.
* ``operators``  ``DataFrame -> DataFrame`` building blocks (cleaning,
                 statistics, trajectories, scaling, labels, quality reports).
* ``plans``      feature profiles, training, scoring and the named jobs.
* ``streaming``  Structured Streaming versions of ingest, de-duplication and
                 per-driver state.
"""

__all__ = ["schema", "session"]
