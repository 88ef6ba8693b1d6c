"""End-to-end jobs that validate arguments, compose operators, and write tables and reports."""
