"""End-to-end jobs.  Each public function takes a SparkSession and the
folder holding the raw tables, composes sources and operators, and returns a
DataFrame; jobs that store results say where in their parameters."""
