"""Jobs: each one a complete question about the feeds or the ODS, taking (spark, folder)."""
