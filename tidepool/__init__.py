"""tidepool: Spark jobs that take tabular records from a raw message feed to predictions.

The package ingests JSON message feeds and delimited files into numbered
batches, profiles and aggregates them, builds MLlib features, trains and
versions regression, classification and clustering models, scores whole
tables or streams, and describes the resulting segments.

Layout:

* ``functions``  column expressions (JSON decoding, hashing, text cleanup)
* ``sources``    feeds, CSV/TSV scans and sinks, catalog tables, publishing
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs built from operators (training, scoring, reports)
* ``streaming``  Structured Streaming ingest, lakehouse and stream scoring
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
