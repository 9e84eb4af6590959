"""pawlytics: retail sales analytics on Spark.

Loads raw pet-shop sale records from two differently typed sources (tables,
CSV export files or JDBC databases), cleans and unions them into a typed
staging table, builds a dimensional model of eight dimensions and one fact,
and derives ranked report marts and audits, all as DataFrame plans.
"""

__version__ = "0.1.0"
