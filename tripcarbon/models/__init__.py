"""Statistical models of trips and their emissions."""
