"""dbfleet: Spark jobs for the operational data of a fleet of database servers.

Collectors ship catalog snapshots, statistics, sessions, locks, settings, server logs,
administration requests, access-rule requests and backup jobs from every server into
shared tables.  This package turns those tables into the health, alarm, audit and
lifecycle reports a database team runs, for every host and every point in time at once.

Layout:

* ``functions`` - reusable ``Column`` expressions (size formatting, 32-bit xid age, ...).
* ``sources``   - readers and writers: fleet tables, log parsing, JDBC, text exports.
* ``operators`` - ``DataFrame -> DataFrame`` reports grouped by subject.
* ``plans``     - runnable jobs ``(spark, root) -> DataFrame`` that read the fleet tables
  under ``root`` and compose the operators, including the ones that write results.
* ``streaming`` - Structured Streaming forms of the polling jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
