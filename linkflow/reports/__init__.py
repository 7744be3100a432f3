"""Reports and audits on the table of linked handovers."""
