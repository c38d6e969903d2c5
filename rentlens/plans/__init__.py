"""Jobs over a folder of stored tables, each taking (spark, base_dir), and whole flows."""
