"""lakeledger: a PySpark library that maintains a consumer-lending warehouse.

It copies operational tables in parallel key ranges, merges change logs into
date-partitioned snapshots, publishes de-identified guest copies and builds
customer-level lending and onboarding marts and reports, all as DataFrame
plans that Catalyst optimizes and Spark runs at cluster scale.
"""

__version__ = "0.1.0"
