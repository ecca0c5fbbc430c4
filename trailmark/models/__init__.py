"""Models of player behaviour, fitted with Spark ML."""
