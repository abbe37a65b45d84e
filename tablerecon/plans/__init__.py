"""End-to-end jobs that validate their inputs, run several operators and write the results."""
