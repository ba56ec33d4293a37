"""End-to-end jobs. Each ``run_<name>(spark, base_dir)`` reads the capture tables in
``base_dir`` and returns the job's result DataFrame; the DataFrame-level steps
are importable on their own."""
