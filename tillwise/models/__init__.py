"""Model training, persistence and inference, and the model registry."""
