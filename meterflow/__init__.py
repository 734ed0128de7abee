"""meterflow: Spark jobs for electricity metering, EV-charging billing and collection monitoring.

Every operator is a plain function from DataFrames to a DataFrame, so one plan covers
the whole fleet and every month at once.  Sub-packages:

* ``functions``  column expressions: parsing, time buckets, tariff calendar, decimals, registers
* ``sources``    readers of landed text files, posted JSON bodies and device captures; writers
* ``operators``  joins, windows and aggregations over readings, meters, prices and the run ledger
* ``plans``      multi-step jobs (imports into the store, month close, dashboard)
* ``streaming``  Structured Streaming versions of the ingest and monitoring jobs
"""

__version__ = "0.1.0"
