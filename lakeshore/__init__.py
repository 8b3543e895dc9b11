"""lakeshore: an order, customer and event data platform on Spark.

The package turns an online shop's raw lake data into tested marts and operational signals:

* ``sources``    - lake scans, arrival checks, loads, partitioned tables, catalog crawls.
* ``operators``  - staging and mart models, data checks, expectation suites, profiling,
                   anomaly detection, monitoring rollups and alarms.
* ``streaming``  - decoding, routing, archiving and keyed upserts of JSON record streams.
* ``functions``  - reusable column expressions shared by the operators.
* ``plans``      - named end-to-end queries and jobs of ``(spark, root)``, reading the lake
                   tables under ``root`` and composing the operators.

Everything is expressed with DataFrames so that Catalyst plans the work; only verdicts and
small metadata ever reach the driver.
"""

__all__ = ["session"]
