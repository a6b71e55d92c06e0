"""Named reports: one function per report, each taking (spark, source folder, options)."""
