"""adlens: performance-marketing analytics as Spark DataFrame jobs.

Every public function takes DataFrames (or a session and paths) and returns a lazy
DataFrame, so one plan covers any number of channels, campaigns, experiments and
portfolios.  Sub-packages:

- ``sources``: declared schemas, feed readers and the validating loaders.
- ``functions``: column-expression helpers (exact rounding, safe ratios, erfc).
- ``operators``: reports, anomaly detection, experiment audits, attribution,
  budget allocation, data-quality audits and approximate aggregates.
- ``plans``: scheduled jobs that load feeds and publish result tables.
- ``streaming``: micro-batch versions of the loaders and daily aggregates.
"""

__version__ = "0.1.0"
