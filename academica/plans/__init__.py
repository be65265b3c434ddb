"""The registrar's jobs, one function per job, each taking (spark, table folder)."""
