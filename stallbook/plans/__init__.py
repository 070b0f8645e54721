"""Entry points that take a SparkSession and a landing folder and return a DataFrame.

They combine sources, jobs and reports so raw inputs can be explored without a persistent warehouse.
Those that run a job create a temporary warehouse in the cluster's shared folder and return the job's output.
"""
