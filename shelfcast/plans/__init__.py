"""End-to-end jobs.  Each job takes a SparkSession and the folder holding
the tables, composes operators and returns the result DataFrame; jobs that
also persist state take an output folder."""
