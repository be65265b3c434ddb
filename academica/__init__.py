"""Academic records analytics on Spark.

Registration gating, grading, warnings and suspensions, audit trails, course
reports, table integrity checks and database-session monitoring, written as
DataFrame jobs that scale with the record tables.

Subpackages:

* ``sources``   -- declared schemas, table readers and the run-committed table store
* ``functions`` -- column expressions (letter grade rule, audit payloads, score parsing)
* ``operators`` -- reusable DataFrame operators (integrity checks, id assignment,
  chain following over "points to one other row" graphs, text rendering)
* ``plans``     -- the registrar's jobs, one function per job
* ``streaming`` -- Structured Streaming forms of the change-driven jobs
"""

from academica.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
