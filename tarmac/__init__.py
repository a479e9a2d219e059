"""tarmac: flight punctuality analytics on Spark.

The package cleans raw flight records into typed datasets, scales them for
load tests, and builds two reports:

* the carrier report: per operating carrier and origin airport, flights, late
  arrivals with their minimum, maximum and mean delay, the cancellation rate
  and the months with traffic;
* the delay-band report: per origin airport and month, operated flights in
  three departure-delay bands with their mean positive delays, and the most
  frequent cancellation cause.

Every operator is a DataFrame-to-DataFrame function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the scans and
keeps the work inside whole-stage code generation. Sources and sinks live in
``tarmac.sources`` and ``tarmac.sinks``; end-to-end jobs in ``tarmac.plans``;
continuous and incremental variants in ``tarmac.streaming``.
"""

from tarmac.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA, REQUIRED_COLUMNS

__all__ = ["FLIGHT_COLUMNS", "FLIGHT_SCHEMA", "REQUIRED_COLUMNS"]
