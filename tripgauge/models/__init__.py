"""Tree models: MLlib training, model registry, scoring and evaluation."""
