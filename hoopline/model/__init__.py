"""The playoff model: PCA and a decision tree over the wide player table."""
