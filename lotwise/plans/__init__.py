"""Multi-step jobs that publish several tables together."""
