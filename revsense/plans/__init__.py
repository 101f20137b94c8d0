"""End-to-end jobs over a folder of tables: training, evaluation, scoring and reports."""
