"""Multi-step batch jobs that read and write data and are safe to rerun after an interruption."""
