"""Whole jobs. Each public function takes a SparkSession and a data folder
holding the packet tables and returns the job's result as a DataFrame."""
