"""Declared source and target models, readers, staging and publishing."""
