"""Donor and email-campaign analytics on Spark.

The library turns six CRM extracts (accounts, gifts, mailing addresses,
contacts, email campaigns and email activity events) into giving summaries,
donor personas, campaign rankings, trailing seven-day metrics and a
church-versus-other-donors view. Every analysis is a lazy DataFrame
transformation built from Spark SQL expressions; `donorscope.jobs` exposes
one `(spark, data_dir)` entry point per report table.
"""

__version__ = "0.1.0"
