"""Distributed fitting, cross-validation and tuning; all folds and candidates share each scan."""
