"""Multi-step batch jobs that write their results as tables in an output folder."""
