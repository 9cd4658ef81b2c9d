"""End-to-end batch jobs that read input, quarantine invalid data and write tables."""
