"""pitwall: batch analytics for motor-racing results on Apache Spark.

The library loads delivered racing feeds (CSV and JSON, in dated delivery
folders) into typed processed tables with lineage columns, merges later
deliveries and corrections, builds presentation marts (wide race results,
season standings, rescored results) and runs analyses over them: dominance
rankings, lap and pit-stop analytics, data-quality reports, slowly changing
dimensions, high-water-mark loads and streaming updates.

Every operator is a plain DataFrame function, so Catalyst plans, prunes and
pushes down filters, and all work runs in Spark executors.
"""

__version__ = "0.1.0"
