"""The reports, checks, profiles and batch jobs of regulatory reporting."""
