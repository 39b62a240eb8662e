"""Named jobs over the service's tables.

Each public function of :mod:`nubila.plans.queries` takes ``(spark,
base_dir)``, reads the raw tables under ``base_dir`` and returns the job's
result as a DataFrame.  Jobs that maintain tables or run streams write below
the session's shared checkpoint folder and return the table they produced.
"""
