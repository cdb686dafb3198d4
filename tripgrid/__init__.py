"""GPS trip analytics and destination prediction on Apache Spark."""
