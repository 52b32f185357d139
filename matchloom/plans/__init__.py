"""Batch jobs. Each takes a session and a source folder of tables and returns its result.

Jobs that change or publish tables also take ``store``, the folder to keep them in. They never touch the
source, and running one again on the same store applies nothing twice. Without a store they work in a new
scratch folder, which makes the run a rehearsal. Jobs that only read take a ``store`` too, and then see what
has been recorded there.

A module ending in ``_sql`` states the same results in plain DuckDB SQL, for the tests to compare with.
"""
