"""Model definitions: hyperparameter specifications, and the terms and trees of fitted models."""
