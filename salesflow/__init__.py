"""salesflow: batch and streaming sales ETL and analytics on Apache Spark.

The package validates raw shop feeds against ordered quality rules, dead-letters the
rejected rows, reloads typed tables and builds revenue, customer and payment reports
on top of them. Every job is a plan of DataFrame operations; the skew-aware helpers in
``salesflow.operators`` keep hot keys from collapsing onto a single task.
"""

__version__ = "0.1.0"
