"""Statistical models of the rental market, trained on Spark and stored in the warehouse."""
