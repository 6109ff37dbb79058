"""Jobs and queries. Each takes a SparkSession and an input folder, and returns its main result.

Jobs that write output also take `output_dir`, which defaults to a scratch folder that exists for
the lifetime of the application.
"""
