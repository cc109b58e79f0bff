"""Informality prediction: data splitting, feature encoding, MLlib training, evaluation and explainability."""
