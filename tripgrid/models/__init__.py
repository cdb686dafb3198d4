"""Train, score and evaluate Spark ML models that predict trip destinations and arrival times."""
