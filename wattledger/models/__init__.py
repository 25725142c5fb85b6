"""Statistical models of the fleet, fitted with Spark on all readings without sampling."""
