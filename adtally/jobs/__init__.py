"""End-to-end jobs. The caller supplies each job's inputs and output locations."""
