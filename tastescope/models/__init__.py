"""Classifiers trained on the domains that users visit."""
