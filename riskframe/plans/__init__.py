"""End-to-end jobs that read inputs from storage and write output tables to a run directory."""
