"""Named jobs: each takes a session and the folder of landed tables and
returns the job's result as a DataFrame. Jobs that store tables write them
under ``spark.checkpoint.dir`` and return what they stored, read back."""
