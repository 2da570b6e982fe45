"""Statistical models and iterative estimators: distribution fitting, clustering and prediction."""
