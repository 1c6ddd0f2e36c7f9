"""Ready-made queries and jobs.

Every public function here takes ``(spark, base_dir)`` (plus keyword
parameters with the documented defaults), reads the topic and store tables
under ``base_dir`` and returns a DataFrame.  Jobs that deliver to a store run
to completion and return what the store holds afterwards.
"""
