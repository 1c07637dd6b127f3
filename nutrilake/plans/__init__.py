"""Plans: end-to-end jobs and named queries over stored tables."""
