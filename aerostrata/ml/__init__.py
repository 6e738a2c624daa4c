"""Flight delay models, trained with Spark ML on the gold features and always evaluated on an out-of-time holdout."""
