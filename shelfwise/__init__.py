"""shelfwise: retail supply-chain analytics on Spark.

The library turns raw point-of-sale lines, stock snapshots, a purchase-order
change feed and promotions into the derived tables a replenishment team works
from (daily sales, inventory position, OTIF order lines, stockout flags and
demand features), trains one demand model per store and SKU in parallel, and
derives forecasts, anomalies, days of cover, KPIs, data-quality reports and
ranked replenishment actions.

Layout:

* ``sources``   typed reads of the base tables and parsing of raw sales files
* ``functions`` small column-expression helpers shared by the operators
* ``operators`` pure ``DataFrame -> DataFrame`` transformations
* ``plans``     jobs that read a table folder, run operators and publish results
* ``streaming`` Structured Streaming jobs that keep derived tables current
"""

__version__ = "0.3.1"
