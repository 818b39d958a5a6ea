"""rivulet: Spark jobs for the raw (ODS) and detail (DWD) layers of an e-commerce warehouse.

Two feeds are handled:

* app logs: collector requests become raw lines, raw lines are parsed, bad lines are set
  aside, each device's new-visitor flag is repaired, and records are split into launch
  (start), impression (display) and page detail streams;
* database change capture: binlog messages become uniform change rows, JSON envelopes,
  typed add/retract streams and current tables that Spark SQL can query.

Every transform is a plain ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so one function serves batch and Structured Streaming alike.
"""

__version__ = "0.1.0"
