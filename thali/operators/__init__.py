"""DataFrame operators shared by the reports and jobs."""
