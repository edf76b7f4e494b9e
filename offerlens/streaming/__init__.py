"""Structured Streaming jobs over the event log.

* ``ingest``: parse the log as it arrives and append it, routed by event type,
  to exactly-once file sinks; rejected rows go to a quarantine sink.
* ``live``: running per-hour, per-customer and per-offer-day aggregates kept in
  Spark's state store and merged into change-log tables.
* ``incremental``: attribution and customer statistics kept current by
  recomputing, per batch, only the customers the batch touched.
"""
