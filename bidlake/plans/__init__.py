"""End-to-end jobs and queries over a dataset folder of raw report tables."""
