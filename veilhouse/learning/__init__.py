"""Models trained on the tables, using Spark ML or plain aggregations."""
