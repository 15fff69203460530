"""Load plans: jobs that move source data through the bronze, silver and gold layers of a persisted warehouse."""
