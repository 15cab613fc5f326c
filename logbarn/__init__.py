"""logbarn: a Spark-native warehouse and report suite for CDN access logs.

The package reads gzipped JSON log objects (as files in a bucket, or as landed
tables), repairs and validates their entries, loads them into a Parquet star
schema with an ingest manifest, names client networks from registry and
droplist feeds, and produces traffic reports.  Every step is a DataFrame
transformation planned by Catalyst; Python runs on executors only to gunzip
object bytes and to frame the rare objects whose JSON values span lines.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
