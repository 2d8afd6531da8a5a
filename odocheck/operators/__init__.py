"""DataFrame operators of the report and of the audits around it."""
