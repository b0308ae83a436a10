"""Advertising-campaign analytics and data publishing on Apache Spark.

The package turns raw ad tables (campaigns, ads, viewers, exposures,
conversions, attributions) into the enriched ``campaign_raw`` fact table,
campaign KPIs, attribution and data-quality reports, and publishes tables or
slices of them to recipients as views, file exports, snapshots and streams.

Subpackages:

* ``sources``   -- declared schemas, file readers, catalog storage, generators
* ``functions`` -- column expressions (repeatable draws, keys, share filters)
* ``operators`` -- DataFrame-to-DataFrame transformations (joins, aggregates)
* ``plans``     -- end-to-end jobs that read, compute and store
* ``streaming`` -- Structured Streaming jobs over the impression log
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
