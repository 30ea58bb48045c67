"""tillroll: retail sales and customer analytics on Apache Spark.

The library reads shop invoice lines, daily sales and raw CSV landings,
cleans and types them, and computes the reports a sales team works from:
headline KPIs, gap-free revenue trends, product and country rankings,
RFM (recency, frequency, monetary) segments, customer lifetime value,
cohorts, data-quality reports and streaming loads of landed sales files.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
