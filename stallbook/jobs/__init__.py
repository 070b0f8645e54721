"""Jobs that load landed inputs into a warehouse. Each is idempotent and safe to rerun after a failure."""
