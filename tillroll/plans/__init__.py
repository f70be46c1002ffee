"""Query plans over a dataset folder, and the end-to-end batch jobs."""
