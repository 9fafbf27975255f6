"""Global (cohort-level) and local (per-stay) explanations of fitted models."""
