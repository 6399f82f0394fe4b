"""Plans: whole jobs and reports composed from operators over a folder of tables.

Every public function here takes ``(spark, root)`` where ``root`` holds the
raw tables as ``<root>/<name>.parquet``, and returns a DataFrame. Jobs that
write (snapshots, streams, the refresh cycle) work in a fresh folder under
the session's checkpoint root.
"""
