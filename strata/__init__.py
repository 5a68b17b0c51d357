"""strata: a PySpark library that turns raw CRM and ERP extracts into an analytics-ready star schema.

Layers:
  bronze  typed, uncleaned copies of the delivered CSV extracts (``strata.sources``)
  silver  cleaned, deduplicated tables with rebuilt version history (``strata.plans.silver``)
  gold    customer and product dimensions and a sales fact (``strata.plans.gold``)

Operators are plain functions over ``Column`` and ``DataFrame`` built from Spark built-ins, so every
step stays inside the JVM and Catalyst can push filters and prune columns end to end.
"""

__version__ = "0.1.0"
