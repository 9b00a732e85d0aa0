"""End-to-end jobs built from the operators: training, evaluation, tuning, loading and serving."""
