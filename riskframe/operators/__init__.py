"""DataFrame operators that select, profile, prepare, score, evaluate and validate stays."""
