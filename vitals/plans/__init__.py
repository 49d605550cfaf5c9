"""Jobs: bronze loads, silver and gold models, checks, analyses and the
per-source refresh jobs.  Each public job takes ``(spark, input_dir)`` where
``input_dir`` holds the raw input tables, and returns a DataFrame."""
